SELECT supplier_id, len(lags) AS invoice_rows, len(list_filter(lags, lambda days: days < 0)) AS early_rows,
       list_avg(lags) AS mean_days, lags[(invoice_rows + 1) // 2] AS median_days,
       lags[(9 * invoice_rows + 9) // 10] AS p90_days, lags[-1] AS max_days
FROM (
    SELECT supplier_id, list_sort(list((invoice_date - order_date)::INTEGER)) AS lags
    FROM po_invoices JOIN po_orders USING (order_id)
    WHERE invoice_date IS NOT NULL
    GROUP BY supplier_id
)
