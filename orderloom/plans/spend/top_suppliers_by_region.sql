SELECT region, order_year, (row_number() OVER (market ORDER BY spend DESC, supplier_id))::INTEGER AS place,
       supplier_id, supplier_name, spend, spend::DOUBLE / (sum(spend) OVER market)::DOUBLE AS share
FROM (
    SELECT town AS region, year(order_date)::INTEGER AS order_year, supplier_id, supplier_name,
           sum(item_amount)::DECIMAL(34, 6) AS spend
    FROM po_items JOIN po_orders USING (order_id) JOIN stored_suppliers USING (supplier_id)
    WHERE item_amount > 0
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY region, order_year)
QUALIFY place <= 5
