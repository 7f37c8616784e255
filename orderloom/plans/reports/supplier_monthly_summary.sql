SELECT * EXCLUDE (month) FROM supplier_summary_rows
