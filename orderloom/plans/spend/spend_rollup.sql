SELECT CASE grouping(country, town, order_period) WHEN 0 THEN 'month' WHEN 1 THEN 'town' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country, town, order_period, count(*) AS order_rows, count(DISTINCT supplier_id) AS supplier_count,
       count(DISTINCT (supplier_id, order_ref)) AS purchase_orders,
       sum(item_sum)::DECIMAL(34, 6) AS item_total, sum(invoice_sum)::DECIMAL(34, 6) AS invoice_total
FROM (SELECT *, strftime(order_date, '%Y-%m') AS order_period FROM totalled_orders)
JOIN stored_suppliers USING (supplier_id)
GROUP BY ROLLUP (country, town, order_period)
HAVING count(*) > 0
