-- The rows of the monthly supplier summary, with the calendar month beside its label.
SELECT month, rpad(monthname(month), 9, ' ') || strftime(month, ' %Y') AS order_month,
       supplier_name, contact_name, contact_no_1, contact_no_2, total_orders,
       if(abs(cents) >= 1e9, repeat('#', 15), lpad(format('{:,.2f}', cents), 15, ' ')) AS order_total_amount
FROM (
    SELECT date_trunc('month', order_date) AS month, supplier_name, contact_name, contact_number,
           contact_no_1, contact_no_2, count(*) AS total_orders, round(sum(order_total_amount), 2) AS cents
    FROM displayed_orders
    WHERE order_date BETWEEN '2024-01-01' AND '2024-08-31'
    GROUP BY ALL
)
