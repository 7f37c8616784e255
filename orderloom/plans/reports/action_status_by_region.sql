SELECT region, order_period,
       count(*) FILTER (action_status = 'To follow up') AS follow_up_rows,
       count(*) FILTER (action_status = 'To verify') AS verify_rows,
       count(*) FILTER (action_status = 'No Action') AS no_action_rows,
       (sum(invoice_total) FILTER (action_status = 'To follow up'))::DECIMAL(34, 6) AS follow_up_amount,
       (sum(invoice_total) FILTER (action_status = 'To verify'))::DECIMAL(34, 6) AS verify_amount,
       (sum(invoice_total) FILTER (action_status = 'No Action'))::DECIMAL(34, 6) AS no_action_amount
FROM order_summary_rows
GROUP BY region, order_period
