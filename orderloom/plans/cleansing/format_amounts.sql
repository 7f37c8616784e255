SELECT src_seq,
       CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN coalesce(lpad(format('{:,.2f}', cents), 15, ' '), repeat('#', 15))
       END AS formatted
FROM (
    SELECT src_seq, trim(order_total_amount, ' ') AS text,
           CASE WHEN abs(try_cast(text AS DOUBLE)) < 0.001 THEN 0
                ELSE try_cast(try_cast(text AS DECIMAL(38, 2)) AS DECIMAL(11, 2))
           END AS cents
    FROM staged_rows
)
