-- Every value of the four model tables as text, with the key of its row.
SELECT 'po_suppliers' AS table_name, *
FROM (SELECT supplier_id AS row_id, COLUMNS(*)::VARCHAR FROM stored_suppliers)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'po_orders', *
FROM (SELECT order_id AS row_id, COLUMNS(*)::VARCHAR FROM stored_orders)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'po_items', *
FROM (SELECT item_id AS row_id, COLUMNS(*)::VARCHAR FROM stored_items)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'po_invoices', *
FROM (SELECT invoice_id AS row_id, COLUMNS(*)::VARCHAR FROM stored_invoices)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
