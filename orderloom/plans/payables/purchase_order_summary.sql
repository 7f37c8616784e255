SELECT supplier_id, order_ref, town AS region,
       rank() OVER (PARTITION BY town ORDER BY max(order_total_amount) DESC NULLS FIRST) AS region_rank,
       count(DISTINCT order_id) AS order_rows, min(order_date) AS order_date, max(order_total_amount) AS order_total,
       coalesce(string_agg(DISTINCT invoice_reference, '|' ORDER BY invoice_reference), 'No Invoices') AS invoice_references,
       sum(invoice_amount)::DECIMAL(34, 6) AS invoice_total,
       CASE WHEN bool_or(invoice_status = 'Pending') THEN 'To follow up'
            WHEN count(invoice_id) = 0 OR count(invoice_status) < count(invoice_id) THEN 'To verify'
            ELSE 'No Action'
       END AS action_status
FROM stored_orders JOIN stored_suppliers USING (supplier_id) LEFT JOIN stored_invoices USING (order_id)
GROUP BY supplier_id, order_ref, town
