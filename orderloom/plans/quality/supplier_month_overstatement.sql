SELECT supplier_id, order_month, count(*) AS order_rows, count(*) FILTER (is_greatest) AS purchase_orders,
       sum(order_total_amount)::DECIMAL(34, 6) AS reported_total,
       (sum(order_total_amount) FILTER (is_greatest))::DECIMAL(34, 6) AS purchase_order_total,
       (reported_total - purchase_order_total)::DECIMAL(34, 6) AS overstated_by
FROM (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month,
           row_number() OVER (PARTITION BY supplier_id, order_ref, order_month ORDER BY order_total_amount DESC) = 1 AS is_greatest
    FROM stored_orders
    WHERE order_date BETWEEN '2024-01-01' AND '2024-08-31'
)
GROUP BY supplier_id, order_month
