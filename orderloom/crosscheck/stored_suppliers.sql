-- The suppliers with empty strings as null.
SELECT supplier_id, nullif(COLUMNS(* EXCLUDE (supplier_id)), '') FROM po_suppliers
