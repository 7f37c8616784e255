SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT coalesce(
        first([
            concat('Order Reference: ', order_reference),
            concat('Order Date: ', order_date),
            concat('Supplier Name: ', supplier_name),
            concat('Order Total Amount: ', order_total_amount),
            concat('Order Status: ', order_status),
            concat('Invoice References: ', invoice_references)
        ]),
        ['No order found near the median order total amount.']
    ) AS lines
    FROM median_order_details
)
