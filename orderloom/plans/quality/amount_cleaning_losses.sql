SELECT src_seq, field, text AS raw_value, amount AS cleaned_amount,
       CASE WHEN regexp_matches(text, '^\D*[-(]') THEN 'sign'
            WHEN regexp_matches(text, '[A-Za-z]\.') THEN 'stray_dot'
            WHEN regexp_matches(text, '[A-Za-z]\d|\d[A-Za-z]') THEN 'letter'
            WHEN regexp_matches(text, '(?s)\..*,|,\d\d?$') THEN 'decimal_comma'
       END AS reason
FROM (
    SELECT src_seq, unnest(['order_total_amount', 'order_line_amount', 'invoice_amount']) AS field,
           unnest([order_total_amount, order_line_amount, invoice_amount]) AS text
    FROM staged_rows
) JOIN amount_readings USING (text)
WHERE amount IS NOT NULL AND reason IS NOT NULL
