-- Listening days followed by 30 days of silence, and the next listening day if there is one.
WITH days AS (
    SELECT DISTINCT msno, CASE WHEN regexp_full_match("date", '[0-9]{8}') THEN try_strptime("date", '%Y%m%d')::DATE END AS day
    FROM user_logs WHERE msno IS NOT NULL
)
SELECT msno, day AS last_listen, day + 30 AS alert_date, lead(day) OVER (PARTITION BY msno ORDER BY day) AS returned_on
FROM days WHERE day <= DATE '{last_day}'
QUALIFY alert_date <= DATE '{last_day}' AND coalesce(returned_on > alert_date, true)
