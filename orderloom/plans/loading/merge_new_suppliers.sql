-- All columns but the supplier id, whose new values are free.
SELECT 'stored' AS origin, supplier_id AS origin_id, * EXCLUDE (supplier_id) FROM stored_suppliers
UNION ALL
SELECT 'extract', src_seq, supplier_name, supp_contact_name, address, town, country, supp_contact_number, supp_email
FROM judged_rows
WHERE is_valid AND is_new
QUALIFY src_seq = min(src_seq) OVER (PARTITION BY supplier_name)
