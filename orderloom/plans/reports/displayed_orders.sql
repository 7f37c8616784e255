-- The orders that have a supplier, with their values as reports show them.
SELECT * FROM formatted_orders JOIN stored_suppliers USING (supplier_id) JOIN supplier_directory USING (supplier_id)
