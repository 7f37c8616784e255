WITH created AS (
    SELECT supplier_name, supp_contact_name,
           CASE WHEN recorded_day >= '2024-07-01' THEN 3 WHEN recorded_day >= '2024-01-01' THEN 2 ELSE 1 END AS by_load
    FROM judged_rows
    WHERE is_valid AND is_new
    QUALIFY row_number() OVER (PARTITION BY supplier_name ORDER BY by_load, src_seq) = 1
),
counted AS (
    SELECT supplier_name,
           count(*) FILTER (goes) AS orders_removed,
           sum(if(goes, items, 0))::BIGINT AS items_removed,
           sum(if(goes, invoices, 0))::BIGINT AS invoices_removed,
           count(*) FILTER (NOT goes) AS orders_left,
           sum(if(goes, 0, items))::BIGINT AS items_left,
           sum(if(goes, 0, invoices))::BIGINT AS invoices_left,
           (sum(order_total_amount) FILTER (NOT goes))::DECIMAL(34, 6) AS order_total_left
    FROM (SELECT *, (recorded_day BETWEEN '2024-01-01' AND '2024-06-30') IS TRUE AS goes FROM orders_after_load)
    GROUP BY supplier_name
)
SELECT supplier_name,
       CASE WHEN by_load IS DISTINCT FROM 2 THEN 'earlier' WHEN orders_left > 0 THEN 'kept' ELSE 'removed' END AS outcome,
       if(outcome = 'removed', NULL, coalesce(s.contact_name, supp_contact_name)) AS contact_name,
       counted.* EXCLUDE (supplier_name)
FROM counted LEFT JOIN created USING (supplier_name) LEFT JOIN stored_suppliers s USING (supplier_name)
WHERE orders_removed > 0
