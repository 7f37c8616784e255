-- The stored orders that have a supplier and those that a load adds, each with the totals of its children.
SELECT false AS is_loaded, NULL::DATE AS recorded_day, supplier_id, supplier_name, order_total_amount,
       (SELECT count(*) FROM po_items c WHERE c.order_id = o.order_id) AS items,
       (SELECT sum(item_amount) FROM po_items c WHERE c.order_id = o.order_id) AS item_total,
       (SELECT count(*) FROM po_invoices c WHERE c.order_id = o.order_id) AS invoices,
       (SELECT sum(invoice_amount) FROM po_invoices c WHERE c.order_id = o.order_id) AS invoice_total
FROM stored_orders o JOIN stored_suppliers USING (supplier_id)
UNION ALL
SELECT true, recorded_day, supplier_id, supplier_name, total_value,
       (line_value IS NOT NULL)::INTEGER, line_value,
       (invoice_reference IS NOT NULL)::INTEGER, if(invoice_reference IS NULL, NULL, invoice_value)
FROM judged_rows LEFT JOIN stored_suppliers USING (supplier_name)
WHERE is_valid
