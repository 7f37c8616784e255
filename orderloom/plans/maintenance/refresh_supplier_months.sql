SELECT date_trunc('month', order_date)::DATE AS order_month, supplier_name, count(*) AS total_orders,
       sum(order_total_amount)::DECIMAL(34, 6) AS order_total, count(*) FILTER (is_recent) AS last_added
FROM (
    SELECT order_date, supplier_name, order_total_amount, false AS is_recent
    FROM stored_orders JOIN stored_suppliers USING (supplier_id)
    UNION ALL
    SELECT order_day, supplier_name, total_value, recorded_day >= DATE '2024-12-01' FROM judged_rows WHERE is_valid
)
GROUP BY ALL
