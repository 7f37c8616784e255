-- The order rows with the sums of their items and of their invoices.
SELECT *,
       (SELECT sum(item_amount) FROM stored_items i WHERE i.order_id = o.order_id) AS item_sum,
       (SELECT sum(invoice_amount) FROM stored_invoices i WHERE i.order_id = o.order_id) AS invoice_sum
FROM stored_orders o
