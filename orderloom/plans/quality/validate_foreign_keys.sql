SELECT 'po_orders' AS child_table, order_id AS child_id, 'po_suppliers' AS parent_table, supplier_id AS missing_id
FROM po_orders ANTI JOIN po_suppliers USING (supplier_id)
UNION ALL
SELECT 'po_items', item_id, 'po_orders', order_id FROM po_items ANTI JOIN po_orders USING (order_id)
UNION ALL
SELECT 'po_invoices', invoice_id, 'po_orders', order_id FROM po_invoices ANTI JOIN po_orders USING (order_id)
