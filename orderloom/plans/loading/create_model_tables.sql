SELECT table_name, column_name, required, max_length,
       count(v.column_name) AS row_count,
       count(v.column_name) - count(value) AS null_rows,
       if(max_length IS NULL, NULL, max(length(value)))::INTEGER AS longest,
       count(v.column_name) FILTER (required AND value IS NULL OR length(value) > max_length) AS violations
FROM column_rules LEFT JOIN stored_values v USING (table_name, column_name)
GROUP BY table_name, column_name, required, max_length
