SELECT batch_id, count(*) AS extract_rows,
       count(*) FILTER (is_valid) AS loaded_rows,
       count(*) FILTER (NOT is_valid) AS rejected_rows,
       coalesce(sum(total_value) FILTER (is_valid), 0)::DECIMAL(34, 6) AS loaded_order_total,
       coalesce(sum(total_value) FILTER (NOT is_valid), 0)::DECIMAL(34, 6) AS rejected_order_total,
       coalesce(sum(line_value) FILTER (is_valid), 0)::DECIMAL(34, 6) AS loaded_item_total,
       coalesce(sum(invoice_value) FILTER (is_valid AND invoice_reference IS NOT NULL), 0)::DECIMAL(34, 6) AS loaded_invoice_total,
       coalesce(sum(invoice_value) FILTER (is_valid AND invoice_reference IS NULL), 0)::DECIMAL(34, 6) AS dropped_invoice_total,
       coalesce(sum(invoice_value) FILTER (NOT is_valid), 0)::DECIMAL(34, 6) AS rejected_invoice_total
FROM judged_rows
GROUP BY batch_id
