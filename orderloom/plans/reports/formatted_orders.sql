SELECT *,
       try_cast(regexp_replace(order_ref, '[^0-9]', '', 'g') AS BIGINT) AS order_reference,
       if(abs(round(order_total_amount, 2)) >= 1e9, repeat('#', 15),
          lpad(format('{:,.2f}', round(order_total_amount, 2)), 15, ' ')) AS total_text
FROM stored_orders
