WITH placed AS (
    SELECT order_id, strftime(order_date, '%Y-%m') AS order_period,
           order_date < DATE '2024-01-01' AND order_status = 'Closed' AND order_id NOT IN (
               SELECT order_id FROM stored_invoices WHERE coalesce(invoice_status, 'Pending') = 'Pending'
           ) AS is_settled
    FROM stored_orders
)
SELECT if(is_settled, 'archive', 'live') AS store, table_name, order_period, count(*) AS row_count,
       sum(amount)::DECIMAL(34, 6) AS amount_sum
FROM (
    SELECT 'po_orders' AS table_name, order_id, order_total_amount AS amount FROM po_orders
    UNION ALL SELECT 'po_items', order_id, item_amount FROM po_items
    UNION ALL SELECT 'po_invoices', order_id, invoice_amount FROM po_invoices
) LEFT JOIN placed USING (order_id)
GROUP BY ALL
