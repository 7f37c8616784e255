SELECT town AS region, invoice_hold_reason AS hold_reason,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            WHEN age >= 0 THEN '0-30' WHEN age < 0 THEN 'future' ELSE 'undated'
       END AS age_band,
       count(*) AS invoice_rows, count(DISTINCT supplier_id) AS supplier_count,
       sum(invoice_amount)::DECIMAL(34, 6) AS pending_amount, max(age)::INTEGER AS max_age_days
FROM (SELECT *, DATE '2024-11-30' - invoice_date AS age FROM stored_invoices WHERE invoice_status = 'Pending')
JOIN stored_orders USING (order_id) JOIN stored_suppliers USING (supplier_id)
GROUP BY ALL
