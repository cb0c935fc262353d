-- The day after which each listener's plays exceed an even spread by most, over every day from the first log on.
WITH logs AS (
    SELECT * FROM (
        SELECT *, CASE WHEN regexp_full_match("date", '[0-9]{8}') THEN try_strptime("date", '%Y%m%d')::DATE END AS day
        FROM user_logs)
    WHERE msno IS NOT NULL AND day IS NOT NULL AND day <= {reference_date}
),
spans AS (
    SELECT msno, min(day) AS first, {reference_date} - min(day) + 1 AS n FROM logs GROUP BY msno
),
every_day AS (
    SELECT msno, n, first + CAST(unnest(range(n)) AS INTEGER) AS day FROM spans
),
plays AS (
    SELECT msno, day, sum(coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0) + coalesce(num_985, 0)
                          + coalesce(num_100, 0)) AS plays FROM logs GROUP BY msno, day
),
so_far AS (
    SELECT msno, day, n, row_number() OVER w AS k, sum(coalesce(plays, 0)) OVER w AS s,
           sum(coalesce(plays, 0)) OVER (PARTITION BY msno) AS t
    FROM every_day LEFT JOIN plays USING (msno, day) WINDOW w AS (PARTITION BY msno ORDER BY day)
)
SELECT msno, day + 1 AS break_date, s / k AS plays_before, (t - s) / (n - k) AS plays_after
FROM so_far WHERE k < n AND n * s - k * t > 0
QUALIFY row_number() OVER (PARTITION BY msno ORDER BY n * s - k * t DESC, k) = 1
