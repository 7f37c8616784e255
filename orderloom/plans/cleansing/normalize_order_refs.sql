SELECT src_seq, order_ref, order_number FROM converted_rows
