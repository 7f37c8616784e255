-- Every order as the median order report would show it.
SELECT order_id, order_reference, upper(strftime(order_date, '%d-%b-%Y')) AS order_date,
       display_name AS supplier_name, total_text AS order_total_amount, order_status,
       coalesce(string_agg(invoice_reference, '|' ORDER BY invoice_reference), 'No Invoices') AS invoice_references
FROM formatted_orders LEFT JOIN supplier_directory USING (supplier_id) LEFT JOIN stored_invoices USING (order_id)
GROUP BY ALL
