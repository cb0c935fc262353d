-- Top values of each segment with shares of the listed total (ties broken by value).
WITH snap AS ({snapshot}),
v AS (
    SELECT 'gender' AS segment, gender AS value, 4 AS k FROM snap
    UNION ALL SELECT 'city', city, 8 FROM snap
    UNION ALL SELECT 'payment_method', dominant_payment_method, 8 FROM snap
),
c AS (
    SELECT segment, CASE WHEN value IS NULL OR value = '' THEN 'unknown' ELSE value END AS value,
           any_value(k) AS k, count(*) AS count
    FROM v GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY count DESC, value COLLATE "C") AS rn FROM c),
top AS (SELECT * FROM r WHERE rn <= k)
SELECT segment, value,
       CASE WHEN value = 'unknown' THEN 'Chưa rõ'
            WHEN segment = 'gender' AND value = 'male' THEN 'Nam'
            WHEN segment = 'gender' AND value = 'female' THEN 'Nữ'
            ELSE value END AS label,
       count,
       round_even(count * 100.0 / sum(count) OVER (PARTITION BY segment), 2) AS pct
FROM top
