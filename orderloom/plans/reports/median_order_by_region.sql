WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY town ORDER BY order_total_amount) AS place,
           count(*) OVER (PARTITION BY town) AS order_rows
    FROM stored_orders JOIN stored_suppliers USING (supplier_id)
    WHERE order_total_amount IS NOT NULL
),
centred AS (
    SELECT *, max(order_total_amount) FILTER (place = (order_rows + 1) // 2) OVER (PARTITION BY town) AS low,
           max(order_total_amount) FILTER (place = order_rows // 2 + 1) OVER (PARTITION BY town) AS high
    FROM placed
)
SELECT town AS region, order_rows, ((low + high) * 0.5)::DECIMAL(25, 7) AS median_total, order_id, order_ref,
       order_date, order_total_amount, supplier_name, invoice_references
FROM centred JOIN (SELECT order_id, invoice_references FROM listed_orders) USING (order_id)
WHERE order_total_amount = low
QUALIFY order_id = min(order_id) OVER (PARTITION BY town)
