SELECT *, (((running_total + 50000) * 1000000)::HUGEINT // 100000000000
           - ((running_total - invoice_amount + 50000) * 1000000)::HUGEINT // 100000000000)::BIGINT AS hits
FROM (
    SELECT invoice_id, invoice_reference, invoice_amount,
           (sum(invoice_amount) OVER (ORDER BY invoice_id))::DECIMAL(34, 6) AS running_total
    FROM stored_invoices
    WHERE invoice_amount > 0
)
WHERE hits > 0
