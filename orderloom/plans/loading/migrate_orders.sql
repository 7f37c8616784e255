-- All columns but the new keys, whose values are free.
SELECT src_seq, supplier_name,
       if(is_new, first(r.town) OVER (PARTITION BY supplier_name ORDER BY src_seq), s.town) AS town,
       order_number::VARCHAR AS order_ref, order_day AS order_date, total_value AS order_total_amount,
       order_description, order_status,
       if(line_value IS NULL, NULL, order_description) AS item_description, line_value AS item_amount,
       invoice_reference,
       if(invoice_reference IS NULL, NULL, invoice_day) AS invoice_date,
       if(invoice_reference IS NULL, NULL, invoice_status) AS invoice_status,
       if(invoice_reference IS NULL, NULL, invoice_hold_reason) AS invoice_hold_reason,
       if(invoice_reference IS NULL, NULL, invoice_value) AS invoice_amount,
       if(invoice_reference IS NULL, NULL, invoice_description) AS invoice_description
FROM judged_rows r LEFT JOIN stored_suppliers s USING (supplier_name)
WHERE is_valid
