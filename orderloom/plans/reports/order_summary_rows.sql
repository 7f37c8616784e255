-- The rows of the order summary, with both their stored and their printed values.
SELECT *, if(abs(round(invoice_total, 2)) >= 1e9, repeat('#', 15),
             lpad(format('{:,.2f}', round(invoice_total, 2)), 15, ' ')) AS invoice_text
FROM (
    SELECT town AS region, order_ref, order_reference, order_date, strftime(order_date, '%Y-%m') AS order_period,
           supplier_name, display_name, order_total_amount, total_text, order_status, invoice_reference,
           sum(invoice_amount) AS invoice_total,
           ['To follow up', 'To verify', 'No Action'][
               min(CASE WHEN invoice_status = 'Pending' THEN 1 WHEN invoice_status IS NULL THEN 2 ELSE 3 END)
           ] AS action_status
    FROM displayed_orders LEFT JOIN stored_invoices USING (order_id)
    GROUP BY ALL
)
