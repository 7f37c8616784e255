SELECT row_number() OVER (ORDER BY total_orders DESC, month, supplier_name, line) AS line_no, line
FROM (
    SELECT *, concat_ws(' | ',
        concat('Month: ', order_month),
        concat('Supplier Name: ', supplier_name),
        concat('Supplier Contact Name: ', contact_name),
        concat('Contact No. 1: ', contact_no_1),
        concat('Contact No. 2: ', contact_no_2),
        concat('Total Orders: ', total_orders),
        concat('Order Total Amount: ', order_total_amount)
    ) AS line
    FROM supplier_summary_rows
)
