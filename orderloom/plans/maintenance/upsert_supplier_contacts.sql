WITH aged AS (
    SELECT *, row_number() OVER (ORDER BY recorded_at NULLS FIRST, src_seq) AS recency FROM staged_rows
),
news AS (
    SELECT supplier_name, arg_max(supp_contact_name, recency) AS new_name,
           arg_max(supp_contact_number, recency) AS new_number, arg_max(supp_email, recency) AS new_email
    FROM aged WHERE supplier_name IS NOT NULL GROUP BY supplier_name
),
merged AS (
    SELECT supplier_name, supplier_id, [contact_name, contact_number, email] AS was,
           [coalesce(new_name, contact_name), coalesce(new_number, contact_number), coalesce(new_email, email)] AS now
    FROM stored_suppliers FULL JOIN news USING (supplier_name)
)
SELECT supplier_name, supplier_id AS stored_id,
       CASE WHEN supplier_id IS NULL THEN 'inserted' WHEN was IS DISTINCT FROM now THEN 'updated' ELSE 'unchanged' END AS action,
       now[1] AS contact_name, now[2] AS contact_number, now[3] AS email
FROM merged
