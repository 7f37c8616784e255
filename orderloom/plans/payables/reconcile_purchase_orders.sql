SELECT supplier_id, order_ref, max(order_total_amount) AS order_total,
       sum(item_sum)::DECIMAL(34, 6) AS item_total, sum(invoice_sum)::DECIMAL(34, 6) AS invoice_total,
       (item_total - order_total)::DECIMAL(34, 6) AS item_gap,
       (invoice_total - order_total)::DECIMAL(34, 6) AS invoice_gap,
       CASE WHEN invoice_total IS NULL THEN 'uninvoiced'
            WHEN order_total IS NULL THEN 'no_total'
            ELSE ['under', 'matched', 'over'][sign(invoice_gap) + 2]
       END AS billing
FROM totalled_orders
GROUP BY supplier_id, order_ref
