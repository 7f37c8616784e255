WITH RECURSIVE noded AS (
    SELECT *, min(order_id) OVER (PARTITION BY supplier_id, order_ref) AS node FROM totalled_orders
),
billed AS (
    SELECT DISTINCT node, min(node) OVER (PARTITION BY supplier_id, invoice_reference) AS hub
    FROM noded JOIN stored_invoices USING (order_id)
    WHERE invoice_reference IS NOT NULL
),
links AS (SELECT node, hub AS neighbour FROM billed UNION SELECT hub, node FROM billed),
reached(node, origin) AS (
    SELECT DISTINCT node, node FROM noded WHERE node NOT IN (SELECT node FROM links WHERE neighbour < node)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (node)
)
SELECT supplier_id, order_ref, group_id, count(*) OVER together AS group_size,
       (sum(max(order_total_amount)) OVER together)::DECIMAL(34, 6) AS group_order_total,
       (sum(sum(invoice_sum)) OVER together)::DECIMAL(34, 6) AS group_invoice_total
FROM noded JOIN (SELECT node, min(origin) AS group_id FROM reached GROUP BY node) USING (node)
GROUP BY supplier_id, order_ref, group_id
WINDOW together AS (PARTITION BY group_id)
