WITH RECURSIVE keyed AS (
    SELECT supplier_id, unnest(['n' || name_key, 'e' || email_key, 'p' || phone_key]) AS key FROM supplier_keys
),
reached(supplier_id, origin) AS (
    SELECT supplier_id, supplier_id FROM po_suppliers
    UNION
    SELECT other.supplier_id, origin
    FROM reached JOIN keyed own USING (supplier_id) JOIN keyed other ON other.key = own.key
    WHERE origin < other.supplier_id
)
SELECT supplier_id, master_id, count(*) OVER firm AS cluster_size, orders_before,
       if(supplier_id = master_id, sum(orders_before) OVER firm, 0)::BIGINT AS orders_after
FROM (
    SELECT supplier_id, min(origin) AS master_id,
           (SELECT count(*) FROM po_orders o WHERE o.supplier_id = reached.supplier_id) AS orders_before
    FROM reached
    GROUP BY supplier_id
)
WINDOW firm AS (PARTITION BY master_id)
