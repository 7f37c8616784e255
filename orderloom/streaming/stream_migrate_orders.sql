WITH loaded AS (
    SELECT supplier_name, is_new, first(supp_contact_name ORDER BY src_seq) AS first_contact,
           first(town ORDER BY src_seq) AS first_town, count(*) AS orders_added,
           count(line_value) AS items_added, count(invoice_reference) AS invoices_added,
           sum(total_value)::DECIMAL(34, 6) AS order_total, sum(line_value)::DECIMAL(34, 6) AS item_total,
           (sum(invoice_value) FILTER (invoice_reference IS NOT NULL))::DECIMAL(34, 6) AS invoice_total
    FROM judged_rows
    WHERE is_valid
    GROUP BY supplier_name, is_new
)
SELECT supplier_name, is_new, if(is_new, first_contact, contact_name) AS contact_name,
       if(is_new, first_town, town) AS town, orders_added, items_added, invoices_added,
       order_total, item_total, invoice_total
FROM loaded LEFT JOIN stored_suppliers USING (supplier_name)
