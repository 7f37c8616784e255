SELECT supplier_id, order_ref, count(*) AS order_rows,
       count(DISTINCT order_date) > 1 AS date_differs,
       count(DISTINCT order_total_amount) > 1 AS total_differs,
       count(DISTINCT order_status) > 1 AS status_differs,
       min(order_date) AS first_date, max(order_date) AS last_date,
       min(order_total_amount) AS lowest_total, max(order_total_amount) AS highest_total
FROM stored_orders
GROUP BY supplier_id, order_ref
HAVING date_differs OR total_differs OR status_differs
