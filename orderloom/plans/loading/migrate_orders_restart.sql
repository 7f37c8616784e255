WITH stages(stage, early_loads, late_loads) AS (
    VALUES ('first', 1, 0), ('stopped', 1, 0), ('restarted', 1, 1), ('retried', 1, 1), ('reloaded', 2, 1)
),
loaded AS (
    SELECT *, unnest(range(if(recorded_day < DATE '2024-01-01', early_loads, late_loads)))
    FROM judged_rows, stages
    WHERE is_valid
),
visible AS (
    SELECT stage, 'po_suppliers' AS table_name, NULL::DECIMAL(24, 6) AS amount FROM po_suppliers, stages
    UNION ALL SELECT stage, 'po_orders', order_total_amount FROM po_orders, stages
    UNION ALL SELECT stage, 'po_items', item_amount FROM po_items, stages
    UNION ALL SELECT stage, 'po_invoices', invoice_amount FROM po_invoices, stages
    UNION ALL SELECT stage, 'po_suppliers', NULL FROM loaded WHERE is_new GROUP BY stage, supplier_name
    UNION ALL SELECT stage, 'po_orders', total_value FROM loaded
    UNION ALL SELECT stage, 'po_items', line_value FROM loaded WHERE line_value IS NOT NULL
    UNION ALL SELECT stage, 'po_invoices', invoice_value FROM loaded WHERE invoice_reference IS NOT NULL
)
SELECT stage, table_name, count(visible.stage) AS row_count, sum(amount)::DECIMAL(34, 6) AS amount_sum
FROM (SELECT stage, unnest(['po_suppliers', 'po_orders', 'po_items', 'po_invoices']) AS table_name FROM stages)
LEFT JOIN visible USING (stage, table_name)
GROUP BY ALL
