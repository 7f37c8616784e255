SELECT src_seq, broken[1] AS field, broken[2] AS rule
FROM (
    SELECT src_seq, unnest([
        if(supplier_name IS NULL, ['supplier_name', 'missing'], NULL),
        if(order_number IS NULL, ['order_ref', 'missing'], NULL),
        if(order_day IS NULL, ['order_date', 'missing'], NULL),
        if(namesakes > 1, ['supplier_name', 'ambiguous'], NULL),
        if(length(supplier_name) > 255, ['supplier_name', 'too_long'], NULL),
        if(length(supp_contact_name) > 255, ['supp_contact_name', 'too_long'], NULL),
        if(length(supp_email) > 255, ['supp_email', 'too_long'], NULL),
        if(length(supp_contact_number) > 50, ['supp_contact_number', 'too_long'], NULL),
        if(length(order_description) > 500, ['order_description', 'too_long'], NULL),
        if(length(order_status) > 100, ['order_status', 'too_long'], NULL),
        if(length(address) > 500, ['address', 'too_long'], NULL),
        if(length(town) > 100, ['town', 'too_long'], NULL),
        if(length(country) > 100, ['country', 'too_long'], NULL),
        if(length(invoice_reference) > 100, ['invoice_reference', 'too_long'], NULL),
        if(invoice_reference IS NOT NULL AND length(invoice_status) > 100, ['invoice_status', 'too_long'], NULL),
        if(invoice_reference IS NOT NULL AND length(invoice_hold_reason) > 255, ['invoice_hold_reason', 'too_long'], NULL),
        if(invoice_reference IS NOT NULL AND length(invoice_description) > 500, ['invoice_description', 'too_long'], NULL)
    ]) AS broken
    FROM converted_rows
    LEFT JOIN (SELECT supplier_name, count(*) AS namesakes FROM stored_suppliers GROUP BY ALL) USING (supplier_name)
)
WHERE broken IS NOT NULL
