-- levenshtein counts bytes here, so each pair's own alphabet is first mapped onto single bytes.
WITH pairs AS (
    SELECT l.supplier_id AS left_id, r.supplier_id AS right_id, l.supplier_name AS left_name,
           r.supplier_name AS right_name, l.name_key AS left_key, r.name_key AS right_key,
           regexp_replace(l.name_key || r.name_key, '[a-z0-9]', '', 'g') AS wide
    FROM supplier_keys l JOIN supplier_keys r
      ON l.supplier_id < r.supplier_id AND abs(length(l.name_key) - length(r.name_key)) <= 2
),
mapped AS (
    SELECT *, array_to_string(list_distinct(string_split(wide, '')), '') AS letters,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&()*+,-./:;<=>?@[]^_{|}~' AS spare
    FROM pairs
)
SELECT left_id, right_id, left_name, right_name,
       levenshtein(translate(left_key, letters, spare), translate(right_key, letters, spare))::INTEGER AS distance
FROM mapped
WHERE distance <= 2
