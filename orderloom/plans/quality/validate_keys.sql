WITH checks(table_name, key_column) AS (
    VALUES ('po_suppliers', 'supplier_id'), ('po_suppliers', 'supplier_name'), ('po_orders', 'order_id'),
           ('po_items', 'item_id'), ('po_invoices', 'invoice_id')
),
counted AS (
    SELECT 'supplier_id' AS key_column, supplier_id::VARCHAR AS key, count(*) AS n FROM stored_suppliers GROUP BY key
    UNION ALL SELECT 'supplier_name', supplier_name, count(*) FROM stored_suppliers GROUP BY supplier_name
    UNION ALL SELECT 'order_id', order_id, count(*) FROM stored_orders GROUP BY order_id
    UNION ALL SELECT 'item_id', item_id, count(*) FROM stored_items GROUP BY item_id
    UNION ALL SELECT 'invoice_id', invoice_id, count(*) FROM stored_invoices GROUP BY invoice_id
)
SELECT table_name, key_column,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_rows,
       count(key) AS distinct_keys,
       count(key) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (key IS NOT NULL), 0)::BIGINT AS surplus_rows,
       null_rows = 0 AND repeated_keys = 0 AS passed
FROM checks LEFT JOIN counted USING (key_column)
GROUP BY table_name, key_column
