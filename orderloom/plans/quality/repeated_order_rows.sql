SELECT order_id, min(order_id) OVER alike AS first_id, count(*) OVER alike AS copies,
       supplier_id, order_ref, order_date, order_total_amount, order_description, order_status,
       item_sum::DECIMAL(34, 6) AS item_total, invoice_sum::DECIMAL(34, 6) AS invoice_total
FROM totalled_orders
WINDOW alike AS (
    PARTITION BY supplier_id, order_ref, order_date, order_total_amount, order_description, order_status,
                 item_sum, invoice_sum
)
QUALIFY order_id > first_id
