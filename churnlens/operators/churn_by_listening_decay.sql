-- Churn by time since the last listen and by drop in listening, from logs known at the reference date.
WITH logs AS (
    SELECT msno, CASE WHEN NOT isnan(total_secs) THEN total_secs END AS secs,
           CASE WHEN regexp_full_match("date", '[0-9]{8}') THEN try_strptime("date", '%Y%m%d')::DATE END AS day
    FROM user_logs
),
listening AS (
    SELECT msno, CAST({reference_date} - max(day) AS BIGINT) AS idle,
           coalesce(sum(secs) FILTER (WHERE {reference_date} - day BETWEEN 0 AND 6), 0) AS last_week,
           coalesce(sum(secs) FILTER (WHERE {reference_date} - day BETWEEN 7 AND 13), 0) AS week_before
    FROM logs WHERE day <= {reference_date} GROUP BY msno
),
users AS (
    SELECT l.is_churn, idle,
           CASE WHEN week_before > 0 THEN (week_before - last_week) / week_before ELSE 0 END AS lost
    FROM churn_labels l LEFT JOIN listening USING (msno) WHERE l.is_churn IS NOT NULL
)
SELECT CASE WHEN idle IS NULL THEN 'never' WHEN idle <= 6 THEN '0-6' WHEN idle <= 13 THEN '7-13'
            WHEN idle <= 29 THEN '14-29' ELSE '30+' END AS last_listen,
       CASE WHEN lost >= 0.5 THEN 'strong' WHEN lost > 0 THEN 'some' ELSE 'none' END AS listening_drop,
       count(*) AS users, count(*) FILTER (WHERE is_churn = 1) AS churned,
       count(*) FILTER (WHERE is_churn = 1) / count(*) AS churn_rate
FROM users GROUP BY ALL
