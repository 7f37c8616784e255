SELECT order_number, count(DISTINCT order_ref) AS ref_count,
       string_agg(DISTINCT order_ref, '|' ORDER BY order_ref) AS raw_refs,
       count(*) AS extract_rows, count(DISTINCT supplier_name) AS supplier_count,
       supplier_count > 1 AS crosses_suppliers
FROM converted_rows
WHERE order_number IS NOT NULL
GROUP BY order_number
HAVING ref_count > 1
