WITH parts AS (
    SELECT * EXCLUDE (order_number),
           regexp_extract(order_ref, '[0-9](-[0-9]+)$', 1) AS suffix,
           regexp_replace(left(order_ref, length(order_ref) - length(suffix)), '[^0-9]', '', 'g')::BIGINT AS order_number,
           row_number() OVER (ORDER BY recorded_at NULLS FIRST, src_seq) AS age_rank
    FROM judged_rows
    WHERE is_valid
),
marked AS (
    SELECT *,
           line_value IS NOT NULL AND age_rank = max(age_rank) OVER (
               PARTITION BY supplier_name, order_number, suffix, order_description, line_value
           ) AS is_item,
           invoice_reference IS NOT NULL AND age_rank = max(age_rank) OVER (
               PARTITION BY supplier_name, order_number, suffix, order_description, line_value, invoice_reference
           ) AS is_invoice
    FROM parts
)
SELECT supplier_name, order_number,
       arg_max(order_day, age_rank) AS order_date,
       arg_max(total_value, age_rank) FILTER (total_value IS NOT NULL) AS order_total_amount,
       arg_max(order_status, age_rank) FILTER (order_status IS NOT NULL) AS order_status,
       count(*) FILTER (is_item) AS item_rows,
       (sum(line_value) FILTER (is_item))::DECIMAL(34, 6) AS item_total,
       count(*) FILTER (is_invoice) AS invoice_rows,
       (sum(invoice_value) FILTER (is_invoice))::DECIMAL(34, 6) AS invoice_total,
       count(*) AS extract_rows
FROM marked
GROUP BY supplier_name, order_number
