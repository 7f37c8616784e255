SELECT src_seq, address, town, country FROM converted_rows
