SELECT date_trunc('month', order_day)::DATE AS order_month, supplier_name, count(*) AS total_orders,
       sum(total_value)::DECIMAL(34, 6) AS order_total, max(order_day) AS last_order_date
FROM converted_rows
WHERE supplier_name IS NOT NULL AND order_day IS NOT NULL
GROUP BY ALL
