WITH led AS (
    SELECT supplier_id, left(invoice_amount::VARCHAR, 1)::INTEGER AS first_digit
    FROM po_invoices JOIN po_orders USING (order_id)
    WHERE invoice_amount >= 10
),
compared AS (
    SELECT supplier_id, digit::INTEGER AS digit, count(*) AS n, count(*) * log10(1 + 1 / digit) AS expected,
           count(*) FILTER (first_digit = digit) - expected AS excess
    FROM led, range(1, 10) digits(digit)
    GROUP BY supplier_id, digit
)
SELECT supplier_id, n AS invoice_rows, round(sum(excess * excess / expected), 3) AS chi_square,
       arg_max(digit, excess) AS favoured_digit, n >= 110 AND chi_square > 26.12 AS is_unusual
FROM compared
GROUP BY supplier_id, n
