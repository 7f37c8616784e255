-- Every readable date text of the extract, with the first of its readings that is a real date.
WITH texts AS (
    SELECT DISTINCT text, lower(regexp_replace(trim(text, ' '), '[^A-Za-z0-9]+', '-', 'g')) AS plain
    FROM (SELECT unnest([order_date, invoice_date]) AS text FROM staged_rows)
),
readings AS (
    SELECT text, 1 AS turn, unnest(regexp_extract(plain, '^(\d\d?)-(\d\d?|[a-z]+)-(\d{4})$', ['d', 'm', 'y'])) FROM texts
    UNION ALL BY NAME
    SELECT text, 2 AS turn, unnest(regexp_extract(plain, '^(\d{4})-(\d\d?|[a-z]+)-(\d\d?)$', ['y', 'm', 'd'])) FROM texts
    UNION ALL BY NAME
    SELECT text, 3 AS turn, unnest(regexp_extract(plain, '^(\d\d)(\d\d|[a-z]{3})(\d{4})$', ['d', 'm', 'y'])) FROM texts
    UNION ALL BY NAME
    SELECT text, 4 AS turn, unnest(regexp_extract(plain, '^(\d{4})(\d\d)(\d\d)$', ['y', 'm', 'd'])) FROM texts
),
month_names AS (
    SELECT n, lower(monthname(make_date(2000, n, 1)))[:unnest([3, 9])] AS m FROM range(1, 13) months(n)
),
dated AS (
    SELECT text, turn, try_cast(y || '-' || coalesce(n::VARCHAR, m) || '-' || d AS DATE) AS day
    FROM readings LEFT JOIN month_names USING (m)
    WHERE y NOT IN ('', '0000')
)
SELECT text, arg_min(day, turn) AS day FROM dated WHERE day IS NOT NULL GROUP BY text
