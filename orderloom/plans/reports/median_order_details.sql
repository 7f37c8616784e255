SELECT * EXCLUDE (order_id)
FROM listed_orders
WHERE order_id IN (
    SELECT order_id
    FROM po_orders JOIN po_suppliers USING (supplier_id) JOIN order_total_median ON order_total_amount = lower_value
)
ORDER BY order_id
LIMIT 1
