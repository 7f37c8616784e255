-- The extract with empty strings as null, and with times as they read in UTC.
SELECT src_seq, batch_id, timezone('UTC', recorded_at) AS recorded_at,
       timezone('UTC', recorded_at)::DATE AS recorded_day,
       nullif(COLUMNS(* EXCLUDE (src_seq, batch_id, recorded_at)), '')
FROM po_extract
