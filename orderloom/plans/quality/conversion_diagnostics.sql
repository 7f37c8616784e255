SELECT src_seq, field, raw_value, label || ': ' || raw_value AS message
FROM (
    SELECT src_seq, 'order_ref' AS field, order_ref AS raw_value, 'Invalid Order Reference' AS label
    FROM converted_rows WHERE order_number IS NULL AND regexp_matches(order_ref, '[0-9]')
    UNION ALL
    SELECT src_seq, 'order_total_amount', order_total_amount, 'Invalid Order Total Amount'
    FROM converted_rows WHERE total_value IS NULL AND regexp_matches(order_total_amount, '[0-9.]')
    UNION ALL
    SELECT src_seq, 'order_line_amount', order_line_amount, 'Invalid Order Line Amount'
    FROM converted_rows WHERE line_value IS NULL AND regexp_matches(order_line_amount, '[0-9.]')
    UNION ALL
    SELECT src_seq, 'invoice_amount', invoice_amount, 'Invalid Invoice Amount'
    FROM converted_rows WHERE invoice_value IS NULL AND regexp_matches(invoice_amount, '[0-9.]')
    UNION ALL
    SELECT src_seq, 'order_date', order_date, 'Invalid Date Format'
    FROM converted_rows WHERE order_day IS NULL AND order_date IS NOT NULL
    UNION ALL
    SELECT src_seq, 'invoice_date', invoice_date, 'Invalid Date Format'
    FROM converted_rows WHERE invoice_day IS NULL AND invoice_date IS NOT NULL AND invoice_reference IS NOT NULL
)
