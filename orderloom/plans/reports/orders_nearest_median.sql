SELECT order_id, supplier_id, order_ref, order_date, order_total_amount, median_total,
       (order_total_amount - median_total)::DECIMAL(25, 7) AS difference
FROM stored_orders JOIN order_total_median ON abs(order_total_amount - median_total) = min_distance
