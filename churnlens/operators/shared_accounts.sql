-- Accounts that play more than 24 hours of music in a day; repeated rows count once.
WITH logs AS (
    SELECT * FROM (
        SELECT *, CASE WHEN regexp_full_match("date", '[0-9]{8}') THEN try_strptime("date", '%Y%m%d')::DATE END AS day
        FROM (SELECT DISTINCT * FROM user_logs))
    WHERE msno IS NOT NULL AND day IS NOT NULL
      AND total_secs >= 0 AND isfinite(total_secs)
),
days AS (
    SELECT msno, day, sum(total_secs) AS secs, count(*) AS n FROM logs GROUP BY msno, day
)
SELECT msno, count(*) FILTER (WHERE secs > 86400) AS days_over, min(day) FILTER (WHERE secs > 86400) AS first_day_over,
       max(secs) AS max_day_secs, sum(n)::BIGINT AS log_rows
FROM days GROUP BY msno HAVING count(*) FILTER (WHERE secs > 86400) > 0
