WITH waiting AS (
    SELECT *, invoice_status IS NOT NULL AS is_pending,
           count(invoice_hold_reason) OVER (PARTITION BY supplier_id, invoice_status, invoice_hold_reason) AS reason_rows
    FROM stored_invoices JOIN stored_orders USING (order_id) JOIN stored_suppliers USING (supplier_id)
    WHERE coalesce(invoice_status, 'Pending') = 'Pending'
)
SELECT supplier_id, supplier_name, contact_name, contact_number,
       count(*) FILTER (is_pending) AS pending_rows,
       (sum(invoice_amount) FILTER (is_pending))::DECIMAL(34, 6) AS pending_amount,
       count(*) FILTER (NOT is_pending) AS unverified_rows,
       (sum(invoice_amount) FILTER (NOT is_pending))::DECIMAL(34, 6) AS unverified_amount,
       min(invoice_date) FILTER (is_pending) AS oldest_pending_date,
       first(invoice_hold_reason ORDER BY reason_rows DESC, invoice_hold_reason) FILTER (is_pending) AS main_hold_reason,
       if(pending_rows > 0, 'To follow up', 'To verify') AS action_status
FROM waiting
GROUP BY supplier_id, supplier_name, contact_name, contact_number
