WITH arriving AS (
    SELECT supplier_name, order_number::VARCHAR AS order_ref, order_day AS order_date,
           total_value AS order_total_amount, order_status
    FROM judged_rows
    WHERE is_valid
    QUALIFY src_seq = max(src_seq) OVER (PARTITION BY supplier_name, order_number)
),
kept AS (
    SELECT supplier_name, order_ref, order_id AS stored_order_id, order_date AS stored_date,
           order_total_amount AS stored_total, order_status AS stored_status
    FROM stored_orders JOIN stored_suppliers USING (supplier_id)
    QUALIFY order_id = max(order_id) OVER (PARTITION BY supplier_name, order_ref)
)
SELECT supplier_name, order_ref,
       CASE WHEN stored_order_id IS NULL THEN 'new'
            WHEN order_date = stored_date
                 AND order_total_amount IS NOT DISTINCT FROM stored_total
                 AND order_status IS NOT DISTINCT FROM stored_status THEN 'same'
            ELSE 'changed'
       END AS state,
       order_date, order_total_amount, order_status, stored_order_id, stored_date, stored_total, stored_status
FROM arriving LEFT JOIN kept USING (supplier_name, order_ref)
