SELECT row_number() OVER (
           ORDER BY region, order_total_amount DESC NULLS FIRST, order_reference, invoice_reference,
                    order_date, supplier_name, order_status, line
       ) AS line_no,
       line
FROM (
    SELECT *, concat_ws(' | ',
        concat('Region: ', region),
        concat('Order Reference: ', order_reference),
        concat('Order Period: ', order_period),
        concat('Supplier: ', display_name),
        concat('Order Total: ', total_text),
        concat('Order Status: ', order_status),
        concat('Invoice Reference: ', invoice_reference),
        concat('Invoice Total: ', invoice_text),
        concat('Action: ', action_status)
    ) AS line
    FROM order_summary_rows
)
