WITH billed AS (
    SELECT invoice_id, supplier_id, invoice_reference, invoice_date, invoice_amount
    FROM stored_invoices JOIN stored_orders USING (order_id)
    WHERE invoice_amount > 0
)
SELECT later.*, count(*) AS earlier_matches,
       first(earlier.invoice_id ORDER BY earlier.invoice_date, earlier.invoice_id) AS first_match_id
FROM billed later JOIN billed earlier USING (supplier_id, invoice_amount)
WHERE (earlier.invoice_date, earlier.invoice_id) < (later.invoice_date, later.invoice_id)
  AND later.invoice_date - earlier.invoice_date <= 7
  AND later.invoice_reference <> earlier.invoice_reference
GROUP BY ALL
