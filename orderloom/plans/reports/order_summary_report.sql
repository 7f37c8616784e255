SELECT region, order_reference, order_period, display_name AS supplier_name, total_text AS order_total_amount,
       order_status, invoice_reference, invoice_text AS invoice_total_amount, action_status
FROM order_summary_rows
