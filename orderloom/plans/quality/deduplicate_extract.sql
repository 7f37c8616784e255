SELECT first_seq AS src_seq, first_batch AS batch_id, copies, last_src_seq
FROM (
    SELECT * EXCLUDE (src_seq, batch_id, recorded_at, recorded_day),
           min(src_seq) AS first_seq, arg_min(batch_id, src_seq) AS first_batch,
           count(*) AS copies, max(src_seq) AS last_src_seq
    FROM staged_rows
    GROUP BY ALL
)
