WITH filled AS (
    SELECT supplier_name, recorded_at, src_seq,
           [last_value(supp_contact_name IGNORE NULLS) OVER history, last_value(supp_address IGNORE NULLS) OVER history,
            last_value(supp_contact_number IGNORE NULLS) OVER history, last_value(supp_email IGNORE NULLS) OVER history] AS state
    FROM staged_rows
    WHERE supplier_name IS NOT NULL AND recorded_at IS NOT NULL
    WINDOW history AS (PARTITION BY supplier_name ORDER BY recorded_at, src_seq)
),
versioned AS (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY supplier_name ORDER BY recorded_at, src_seq) AS version_no
    FROM (
        SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY supplier_name ORDER BY recorded_at, src_seq) AS changes
        FROM filled
    )
)
SELECT supplier_name, version_no, min(recorded_at) AS valid_from,
       lead(min(recorded_at)) OVER (PARTITION BY supplier_name ORDER BY version_no) AS valid_to,
       state[1] AS supp_contact_name, state[2] AS supp_address, state[3] AS supp_contact_number,
       state[4] AS supp_email, count(*) AS extract_rows
FROM versioned
GROUP BY supplier_name, version_no, state
