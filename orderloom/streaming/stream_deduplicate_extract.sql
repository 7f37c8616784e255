-- All columns but src_seq, which may be that of any delivery.
SELECT DISTINCT * EXCLUDE (src_seq, batch_id, recorded_day) FROM staged_rows
