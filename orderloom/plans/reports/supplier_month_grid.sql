SELECT *, (sum(order_total) OVER months)::DECIMAL(34, 6) AS running_total,
       (order_total - lag(order_total) OVER months)::DECIMAL(34, 6) AS total_change
FROM (
    SELECT g.supplier_id, order_month, supplier_name, count(order_id) AS total_orders,
           coalesce(sum(order_total_amount), 0)::DECIMAL(34, 6) AS order_total
    FROM (SELECT *, make_date(2024, unnest(range(1, 9)), 1) AS order_month FROM stored_suppliers) g
    LEFT JOIN stored_orders o ON o.supplier_id = g.supplier_id AND date_trunc('month', order_date) = order_month
    GROUP BY ALL
)
WINDOW months AS (PARTITION BY supplier_id ORDER BY order_month)
