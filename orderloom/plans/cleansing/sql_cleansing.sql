SELECT order_number, day_text AS order_day, period AS order_period, formatted AS order_total,
       count(*) AS extract_rows
FROM normalize_order_refs JOIN convert_dates USING (src_seq) JOIN format_amounts USING (src_seq)
WHERE field = 'order_date'
GROUP BY ALL
