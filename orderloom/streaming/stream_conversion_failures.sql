SELECT recorded_day, field, count(*) AS extract_rows, count(text) AS filled_rows,
       count(text) FILTER (is_unread) AS failed_rows, failed_rows / nullif(filled_rows, 0) AS failure_rate
FROM (
    SELECT recorded_day,
           unnest(['order_ref', 'order_date', 'order_total_amount', 'order_line_amount', 'invoice_date', 'invoice_amount']) AS field,
           unnest([order_ref, order_date, order_total_amount, order_line_amount, invoice_date, invoice_amount]) AS text,
           unnest([order_number IS NULL, order_day IS NULL, total_value IS NULL, line_value IS NULL,
                   invoice_day IS NULL, invoice_value IS NULL]) AS is_unread
    FROM converted_rows
    WHERE recorded_at IS NOT NULL
)
GROUP BY recorded_day, field
