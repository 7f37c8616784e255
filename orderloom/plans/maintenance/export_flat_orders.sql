SELECT order_id, invoice_id, strftime(order_date, '%Y-%m') AS order_period, order_ref, order_date,
       supplier_name, town, country, order_total_amount, order_description, order_status,
       item_sum::DECIMAL(34, 6) AS item_total, invoice_reference, invoice_date, invoice_status, invoice_amount
FROM totalled_orders LEFT JOIN stored_suppliers USING (supplier_id) LEFT JOIN stored_invoices USING (order_id)
