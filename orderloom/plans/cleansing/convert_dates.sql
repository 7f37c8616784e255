SELECT src_seq, field, parsed_date,
       upper(strftime(parsed_date, '%d-%b-%Y')) AS day_text,
       strftime(parsed_date, '%Y-%m') AS period,
       rpad(monthname(parsed_date), 9, ' ') || strftime(parsed_date, ' %Y') AS month_label
FROM (
    SELECT src_seq, unnest(['order_date', 'invoice_date']) AS field,
           unnest([order_day, invoice_day]) AS parsed_date
    FROM converted_rows
)
