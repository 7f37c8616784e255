WITH stages(stage) AS (VALUES ('first'), ('second')),
loaded AS (
    SELECT *, (recorded_day < '2024-07-01') IS NOT TRUE AS is_late FROM judged_rows WHERE is_valid
),
firms AS (
    SELECT supplier_id, supplier_name, town AS region, false AS is_late FROM stored_suppliers
    UNION ALL
    SELECT NULL, supplier_name, town, is_late
    FROM loaded
    WHERE is_new
    QUALIFY row_number() OVER (PARTITION BY supplier_name ORDER BY is_late, src_seq) = 1
),
lines AS (
    SELECT region, false AS is_late,
           (supplier_name, order_ref, order_date, order_total_amount, order_status, invoice_reference) AS line
    FROM order_summary_rows
    UNION ALL
    SELECT region, loaded.is_late,
           (supplier_name, order_number::VARCHAR, order_day, total_value, order_status, invoice_reference)
    FROM loaded JOIN firms USING (supplier_name)
),
entries AS (
    SELECT region, is_late, 1 AS firm FROM firms
    UNION ALL BY NAME
    SELECT region, is_loaded AND (recorded_day < '2024-07-01') IS NOT TRUE AS is_late,
           order_total_amount, items, item_total, invoices, invoice_total
    FROM orders_after_load o JOIN firms f
      ON o.supplier_id IS NOT DISTINCT FROM f.supplier_id AND o.supplier_name IS NOT DISTINCT FROM f.supplier_name
    UNION ALL BY NAME
    SELECT region, min(is_late) AS is_late, 1 AS report_line FROM lines GROUP BY region, line
)
SELECT stage, region, count(firm) AS supplier_rows, count(items) AS order_rows,
       coalesce(sum(items), 0)::BIGINT AS item_rows, coalesce(sum(invoices), 0)::BIGINT AS invoice_rows,
       sum(order_total_amount)::DECIMAL(34, 6) AS order_total, sum(item_total)::DECIMAL(34, 6) AS item_total,
       sum(invoice_total)::DECIMAL(34, 6) AS invoice_total, count(report_line) AS report_rows
FROM entries JOIN stages ON stage = 'second' OR NOT is_late
GROUP BY stage, region
