SELECT src_seq, total_value AS order_total_amount, line_value AS order_line_amount,
       invoice_value AS invoice_amount
FROM converted_rows
