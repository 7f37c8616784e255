WITH middle AS (
    SELECT len(totals) AS value_count,
           totals[(value_count + 1) // 2] AS lower_value,
           totals[value_count // 2 + 1] AS upper_value,
           ((lower_value + upper_value) * 0.5)::DECIMAL(25, 7) AS median_total
    FROM (SELECT list_sort(list(order_total_amount)) AS totals FROM po_orders WHERE order_total_amount IS NOT NULL)
)
SELECT middle.*, abs(order_total_amount - median_total)::DECIMAL(25, 7) AS min_distance, count(*) AS nearest_orders
FROM middle, po_orders
WHERE abs(order_total_amount - median_total) = (SELECT min(abs(order_total_amount - median_total)) FROM middle, po_orders)
GROUP BY ALL
