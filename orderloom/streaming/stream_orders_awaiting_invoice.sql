WITH used AS (
    SELECT src_seq, supplier_name, order_number, recorded_at, invoice_reference, epoch_us(recorded_at) AS micros,
           micros + 720 * 3600000000 AS deadline
    FROM converted_rows
    WHERE recorded_at IS NOT NULL AND supplier_name IS NOT NULL AND order_number IS NOT NULL
)
SELECT src_seq, supplier_name, order_number, recorded_at, first_invoice_at,
       CASE WHEN first_invoice_at IS NOT NULL THEN 'invoiced'
            WHEN deadline < (SELECT max(micros) FROM used) THEN 'overdue'
            ELSE 'waiting'
       END AS state
FROM (
    SELECT o.*, min(i.recorded_at) AS first_invoice_at
    FROM used o
    LEFT JOIN (SELECT * FROM used WHERE invoice_reference IS NOT NULL) i
      ON i.supplier_name = o.supplier_name AND i.order_number = o.order_number
     AND i.micros BETWEEN o.micros AND o.deadline
    WHERE o.invoice_reference IS NULL
    GROUP BY ALL
)
