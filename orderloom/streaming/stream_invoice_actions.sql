SELECT supplier_name, invoice_reference, count(*) AS line_count,
       count(*) FILTER (invoice_status = 'Pending') AS pending_lines,
       count(*) FILTER (invoice_status IS NULL) AS unknown_lines,
       if(pending_lines > 0, 'To follow up', if(unknown_lines > 0, 'To verify', 'No Action')) AS action_status,
       max(recorded_at) AS last_recorded_at
FROM (
    SELECT * FROM staged_rows
    WHERE supplier_name IS NOT NULL AND invoice_reference IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY supplier_name, invoice_reference, order_ref, order_description
        ORDER BY recorded_at DESC NULLS LAST, src_seq DESC
    ) = 1
)
GROUP BY supplier_name, invoice_reference
