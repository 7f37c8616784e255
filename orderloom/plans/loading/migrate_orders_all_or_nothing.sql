WITH batched AS (
    SELECT *, bool_and(is_valid) OVER (PARTITION BY batch_id) AS is_sound FROM judged_rows
),
founders AS (
    SELECT min(src_seq) AS src_seq, true AS founds FROM batched WHERE is_sound AND is_new GROUP BY supplier_name
)
SELECT batch_id, if(is_sound, 'committed', 'aborted') AS outcome, count(*) AS extract_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       min(src_seq) FILTER (NOT is_valid) AS first_invalid_seq,
       count(founds) AS suppliers_added,
       count(*) FILTER (is_sound) AS orders_added,
       count(line_value) FILTER (is_sound) AS items_added,
       count(invoice_reference) FILTER (is_sound) AS invoices_added
FROM batched LEFT JOIN founders USING (src_seq)
GROUP BY batch_id, is_sound
