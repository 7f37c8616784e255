SELECT order_id, page, * EXCLUDE (order_id, page, entries, invoice_references),
       coalesce(entries, 'No Invoices') AS invoice_references
FROM (
    SELECT * REPLACE (coalesce(page, 1) AS page)
    FROM listed_orders LEFT JOIN (
        SELECT order_id, page, string_agg(invoice_reference, '|' ORDER BY invoice_reference) AS entries
        FROM (
            SELECT *, (row_number() OVER (PARTITION BY order_id ORDER BY invoice_reference) + 99) // 100 AS page
            FROM stored_invoices
            WHERE invoice_reference IS NOT NULL
        )
        GROUP BY order_id, page
    ) USING (order_id)
)
