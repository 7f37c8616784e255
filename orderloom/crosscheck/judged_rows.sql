-- The converted extract, marked as to whether a load would store each row.
SELECT *, src_seq NOT IN (SELECT src_seq FROM validate_extract) AS is_valid,
       supplier_name NOT IN (SELECT supplier_name FROM po_suppliers) AS is_new
FROM converted_rows
