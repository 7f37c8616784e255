WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (src_seq, batch_id, recorded_at) FROM po_extract)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_rows,
       coalesce(sum(n) FILTER (value <> ''), 0)::BIGINT AS filled_rows,
       count(*) FILTER (value <> '') AS distinct_values,
       (max(length(value)) FILTER (value <> ''))::INTEGER AS longest,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       coalesce(max(n) FILTER (value <> ''), 0) AS top_rows
FROM (SELECT column_name FROM (DESCRIBE po_extract) WHERE column_type = 'VARCHAR')
LEFT JOIN counted USING (column_name)
GROUP BY column_name
