-- The order rows with empty strings as null.
SELECT order_id, supplier_id, order_date, order_total_amount,
       nullif(COLUMNS(['order_ref', 'order_description', 'order_status']), '')
FROM po_orders
