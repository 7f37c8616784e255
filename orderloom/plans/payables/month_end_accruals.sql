WITH order_months AS (
    SELECT order_id, order_date, town, item_sum,
           last_day(DATE '2023-01-01' + to_months(unnest(range(24))::INTEGER)) AS month_end
    FROM totalled_orders JOIN stored_suppliers USING (supplier_id)
),
balances AS (
    SELECT month_end, town, order_date,
           coalesce(item_sum, 0) - coalesce(sum(invoice_amount) FILTER (invoice_date <= month_end), 0) AS balance
    FROM order_months LEFT JOIN po_invoices USING (order_id)
    WHERE order_date <= month_end
    GROUP BY order_id, month_end, town, order_date, item_sum
)
SELECT month_end, town AS region, count(*) AS open_orders, sum(balance)::DECIMAL(34, 6) AS open_amount,
       min(order_date) AS oldest_order_date
FROM balances
WHERE balance > 0
GROUP BY ALL
