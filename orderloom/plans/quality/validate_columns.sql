SELECT table_name, row_id, column_name, if(value IS NULL, 'missing', 'too_long') AS rule
FROM column_rules JOIN stored_values USING (table_name, column_name)
WHERE required AND value IS NULL OR length(value) > max_length
