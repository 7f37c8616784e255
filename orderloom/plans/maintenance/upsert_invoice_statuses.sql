WITH register AS (
    SELECT supplier_name, invoice_reference, invoice_id, invoice_status AS old_status, invoice_hold_reason AS old_reason
    FROM stored_invoices JOIN stored_orders USING (order_id) JOIN stored_suppliers USING (supplier_id)
    QUALIFY invoice_id = max(invoice_id) OVER (PARTITION BY supplier_name, invoice_reference)
),
news AS (
    SELECT supplier_name, invoice_reference, invoice_status AS new_status, invoice_hold_reason AS new_reason
    FROM staged_rows
    WHERE invoice_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY supplier_name, invoice_reference ORDER BY recorded_at DESC NULLS LAST, src_seq DESC) = 1
)
SELECT supplier_name, invoice_reference, coalesce(new_status, old_status) AS invoice_status,
       if(new_status IS NULL, old_reason, new_reason) AS invoice_hold_reason, old_status AS previous_status,
       CASE WHEN invoice_id IS NULL THEN 'inserted'
            WHEN invoice_status IS DISTINCT FROM old_status OR invoice_hold_reason IS DISTINCT FROM old_reason THEN 'updated'
            ELSE 'unchanged'
       END AS action
FROM register FULL JOIN news USING (supplier_name, invoice_reference)
WHERE supplier_name IS NOT NULL AND invoice_reference IS NOT NULL
