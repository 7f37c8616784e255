-- The columns of the four model tables with their rules.
SELECT table_name, column_name,
       column_name LIKE '%_id' OR column_name IN ('supplier_name', 'order_ref', 'order_date') AS required,
       CASE WHEN column_name IN ('contact_number', 'order_ref') THEN 50
            WHEN column_name IN ('town', 'country', 'order_status', 'invoice_reference', 'invoice_status') THEN 100
            WHEN column_name IN ('supplier_name', 'contact_name', 'email', 'invoice_hold_reason') THEN 255
            WHEN column_name = 'address' OR column_name LIKE '%_description' THEN 500
       END AS max_length
FROM (
    SELECT 'po_suppliers' AS table_name, column_name FROM (DESCRIBE po_suppliers)
    UNION ALL SELECT 'po_orders', column_name FROM (DESCRIBE po_orders)
    UNION ALL SELECT 'po_items', column_name FROM (DESCRIBE po_items)
    UNION ALL SELECT 'po_invoices', column_name FROM (DESCRIBE po_invoices)
)
