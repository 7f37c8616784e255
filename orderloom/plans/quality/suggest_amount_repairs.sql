WITH texts AS (
    SELECT *, regexp_full_match(text, '(\d+|\d{1,3}(,\d{3})+)(\.\d+)?') AS is_sound
    FROM (
        SELECT src_seq, supplier_name, order_ref,
               unnest(['order_total_amount', 'order_line_amount', 'invoice_amount']) AS field,
               unnest([order_total_amount, order_line_amount, invoice_amount]) AS text
        FROM staged_rows
    ) LEFT JOIN amount_readings USING (text)
),
reread AS (
    SELECT *,
           if(regexp_matches(text, '^[ (+-]*[OoIlS]+([^A-Za-z .]|\.[^ ])'), text,
              regexp_replace(text, '^([ (+-]{0,3})[A-Za-z]{2,3}\.?', '\1')) AS uncoded,
           translate(regexp_replace(uncoded, ' [A-Za-z]{2,3}$|/-$|[ \x{A0}()+\p{Sc}]', '', 'g'),
                     '０１２３４５６７８９OoIlS', '012345678900115') AS digits,
           if(ltrim(text, ' ') LIKE '(%', '-', '')
           || if(regexp_full_match(digits, '[^,]*(\.[^,]*,\d+|,\d\d?)'),
                 replace(replace(digits, '.', ''), ',', '.'), replace(digits, ',', '')) AS number
    FROM texts
    WHERE NOT is_sound AND regexp_matches(text, '[0-9０-９]')
)
SELECT src_seq, field, text AS raw_value, amount AS loaded_amount,
       try_cast(number AS DECIMAL(24, 6)) AS suggested_amount,
       EXISTS (
           SELECT 1 FROM texts t
           WHERE t.is_sound AND t.supplier_name = reread.supplier_name AND t.order_ref = reread.order_ref
             AND t.amount = abs(try_cast(number AS DECIMAL(24, 6)))
       ) AS confirmed
FROM reread
WHERE regexp_full_match(number, '-?\d+(\.\d+)?([eE]-?0*\d\d?)?')
  AND suggested_amount IS NOT NULL AND suggested_amount IS DISTINCT FROM amount
