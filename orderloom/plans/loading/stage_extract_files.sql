SELECT (SELECT coalesce(max(src_seq), 0) FROM po_extract) + place AS src_seq,
       (SELECT coalesce(max(batch_id), 0) FROM po_extract) + file_place AS batch_id,
       NULL::TIMESTAMP AS recorded_at, * EXCLUDE (file_name, line_no, kind, place, file_place), file_name, line_no
FROM (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS place, dense_rank() OVER (ORDER BY file_name) AS file_place
    FROM read_extract_files
)
WHERE kind = 'data'
