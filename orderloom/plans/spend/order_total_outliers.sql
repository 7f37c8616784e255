WITH medians AS (
    SELECT supplier_id, len(totals) AS supplier_rows,
           ((totals[(supplier_rows + 1) // 2] + totals[supplier_rows // 2 + 1]) * 0.5)::DECIMAL(25, 7) AS supplier_median
    FROM (
        SELECT supplier_id, list_sort(list(order_total_amount)) AS totals
        FROM po_orders WHERE order_total_amount > 0 GROUP BY supplier_id
    )
)
SELECT order_id, supplier_id, order_total_amount, supplier_rows, supplier_median,
       if(order_total_amount > supplier_median, 'high', 'low') AS direction
FROM po_orders JOIN medians USING (supplier_id)
WHERE order_total_amount > 0
  AND (order_total_amount >= 10 * supplier_median OR order_total_amount <= 0.1 * supplier_median)
