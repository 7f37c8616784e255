-- Every readable amount text of the extract, with its value.
SELECT DISTINCT text, try_cast(kept AS DECIMAL(24, 6)) AS amount
FROM (
    SELECT text, regexp_replace(text, '[^0-9.]', '', 'g') AS kept
    FROM (SELECT unnest([order_total_amount, order_line_amount, invoice_amount]) AS text FROM staged_rows)
)
WHERE regexp_full_match(kept, '\d+\.?\d*|\.\d+')
