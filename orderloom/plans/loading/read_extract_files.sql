WITH cut AS (
    SELECT DISTINCT file_name, line_no, line,
           regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1) AS pieces
    FROM po_file_lines
),
unquoted AS (
    SELECT *, list_transform(pieces, lambda p: nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '')) AS fields
    FROM cut
),
sorted_out AS (
    SELECT file_name, line_no,
           CASE WHEN line = '' THEN 'blank'
                WHEN len(pieces) <> 17 OR array_to_string(pieces, ',') <> line THEN 'malformed'
                WHEN fields = [
                    'order_ref', 'order_date', 'supplier_name', 'supp_contact_name', 'supp_address',
                    'supp_contact_number', 'supp_email', 'order_total_amount', 'order_description',
                    'order_status', 'order_line_amount', 'invoice_reference', 'invoice_date',
                    'invoice_status', 'invoice_hold_reason', 'invoice_amount', 'invoice_description'
                ] THEN 'header'
                ELSE 'data'
           END AS kind,
           if(kind = 'data', fields, NULL) AS f
    FROM unquoted
)
SELECT file_name, line_no, kind, f[1] AS order_ref, f[2] AS order_date, f[3] AS supplier_name,
       f[4] AS supp_contact_name, f[5] AS supp_address, f[6] AS supp_contact_number, f[7] AS supp_email,
       f[8] AS order_total_amount, f[9] AS order_description, f[10] AS order_status,
       f[11] AS order_line_amount, f[12] AS invoice_reference, f[13] AS invoice_date,
       f[14] AS invoice_status, f[15] AS invoice_hold_reason, f[16] AS invoice_amount,
       f[17] AS invoice_description
FROM sorted_out
