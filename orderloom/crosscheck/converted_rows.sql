-- The extract with every converted value beside its text.
SELECT r.*,
       try_cast(regexp_replace(order_ref, '[^0-9]', '', 'g') AS BIGINT) AS order_number,
       ordered_on.day AS order_day,
       invoiced_on.day AS invoice_day,
       total.amount AS total_value,
       line.amount AS line_value,
       billed.amount AS invoice_value,
       nullif(translate(trim(regexp_extract(supp_address, '^[^,]+,[^,]+,[^,]+'), ' '), '-,', ''), '') AS address,
       nullif(trim(regexp_extract_all(supp_address, '[^,]+')[4], ' '), '') AS town,
       nullif(trim(regexp_extract_all(supp_address, '[^,]+')[5], ' '), '') AS country
FROM staged_rows r
LEFT JOIN date_readings ordered_on ON ordered_on.text = order_date
LEFT JOIN date_readings invoiced_on ON invoiced_on.text = invoice_date
LEFT JOIN amount_readings total ON total.text = order_total_amount
LEFT JOIN amount_readings line ON line.text = order_line_amount
LEFT JOIN amount_readings billed ON billed.text = invoice_amount
