WITH small AS (
    SELECT supplier_id, min(order_date) AS day, max(order_total_amount) AS total
    FROM stored_orders
    GROUP BY supplier_id, order_ref
    HAVING total >= 5000 AND total < 10000
)
SELECT supplier_id, min(day) AS first_date, last_date, count(*) AS purchase_orders,
       sum(total)::DECIMAL(34, 6) AS combined_total
FROM small JOIN (SELECT DISTINCT supplier_id, day AS last_date FROM small) USING (supplier_id)
WHERE last_date - day BETWEEN 0 AND 3
GROUP BY supplier_id, last_date
HAVING combined_total >= 10000
