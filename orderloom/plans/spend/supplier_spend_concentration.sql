SELECT * EXCLUDE (all_spend), cumulative_spend::DOUBLE / all_spend::DOUBLE AS cumulative_share,
       CASE WHEN cumulative_spend - spend < 0.80 * all_spend THEN 'A'
            WHEN cumulative_spend - spend < 0.95 * all_spend THEN 'B'
            ELSE 'C'
       END AS spend_class
FROM (
    SELECT *, row_number() OVER largest_first AS place,
           (sum(spend) OVER largest_first)::DECIMAL(34, 6) AS cumulative_spend, sum(spend) OVER () AS all_spend
    FROM (
        SELECT supplier_id, sum(item_amount)::DECIMAL(34, 6) AS spend
        FROM po_items JOIN po_orders USING (order_id)
        WHERE item_amount > 0
        GROUP BY supplier_id
    )
    WINDOW largest_first AS (ORDER BY spend DESC, supplier_id)
)
