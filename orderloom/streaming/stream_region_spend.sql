SELECT window_start, region, count(*) AS line_rows, sum(line_value)::DECIMAL(34, 6) AS line_total,
       max(line_value) AS largest_line
FROM (
    SELECT supplier_name, line_value, date_trunc('week', recorded_day)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM converted_rows
    WHERE recorded_at IS NOT NULL AND line_value IS NOT NULL
)
LEFT JOIN (
    SELECT supplier_name, first(town ORDER BY supplier_id) AS region FROM stored_suppliers GROUP BY supplier_name
) USING (supplier_name)
GROUP BY ALL
