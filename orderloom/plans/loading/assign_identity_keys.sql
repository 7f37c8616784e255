WITH named AS (
    SELECT supplier_name, supplier_id FROM stored_suppliers
    UNION ALL
    SELECT supplier_name,
           (SELECT coalesce(max(supplier_id), 0) FROM po_suppliers) + row_number() OVER (ORDER BY min(src_seq))
    FROM judged_rows WHERE is_valid AND is_new GROUP BY supplier_name
)
SELECT src_seq, supplier_id,
       (SELECT coalesce(max(order_id), 0) FROM po_orders) + count(*) OVER so_far AS order_id,
       CASE WHEN line_value IS NOT NULL
            THEN (SELECT coalesce(max(item_id), 0) FROM po_items) + count(line_value) OVER so_far
       END AS item_id,
       CASE WHEN invoice_reference IS NOT NULL
            THEN (SELECT coalesce(max(invoice_id), 0) FROM po_invoices) + count(invoice_reference) OVER so_far
       END AS invoice_id
FROM judged_rows JOIN named USING (supplier_name)
WHERE is_valid
WINDOW so_far AS (ORDER BY src_seq)
