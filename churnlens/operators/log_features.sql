-- Ten listening features per user at the reference date.
WITH logs AS (
    SELECT
        msno,
        CASE WHEN regexp_full_match("date", '[0-9]{8}') THEN try_strptime("date", '%Y%m%d')::DATE END AS d_date,
        num_25, num_50, num_100,
        CASE WHEN NOT isnan(total_secs) THEN total_secs END AS secs,
        coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0)
            + coalesce(num_985, 0) + coalesce(num_100, 0) AS plays
    FROM user_logs
),
x AS (
    SELECT *, CAST({reference_date} - d_date AS BIGINT) AS d FROM logs
),
agg AS (
    SELECT
        msno,
        count(DISTINCT CASE WHEN d BETWEEN 0 AND 6 THEN d_date END) AS ld7,
        count(DISTINCT CASE WHEN d BETWEEN 0 AND 13 THEN d_date END) AS ld14,
        count(DISTINCT CASE WHEN d BETWEEN 0 AND 29 THEN d_date END) AS ld30,
        coalesce(sum(CASE WHEN d BETWEEN 0 AND 29 THEN num_25 END), 0) AS n25,
        coalesce(sum(CASE WHEN d BETWEEN 0 AND 29 THEN num_50 END), 0) AS n50,
        coalesce(sum(CASE WHEN d BETWEEN 0 AND 29 THEN num_100 END), 0) AS n100,
        coalesce(sum(CASE WHEN d BETWEEN 0 AND 29 THEN secs END), 0) AS secs30,
        coalesce(sum(CASE WHEN d BETWEEN 0 AND 29 THEN plays END), 0) AS plays30,
        coalesce(sum(CASE WHEN d BETWEEN 0 AND 6 THEN secs END), 0) AS a,
        coalesce(sum(CASE WHEN d BETWEEN 7 AND 13 THEN secs END), 0) AS b,
        max(d_date) AS last_date
    FROM x
    GROUP BY msno
)
SELECT
    msno,
    CAST(ld7 AS DOUBLE) AS listen_days_7d,
    CAST(ld14 AS DOUBLE) AS listen_days_14d,
    CAST(ld30 AS DOUBLE) AS listen_days_30d,
    CAST(n25 AS DOUBLE) AS num_25_30d,
    CAST(n50 AS DOUBLE) AS num_50_30d,
    CAST(n100 AS DOUBLE) AS num_100_30d,
    CAST(secs30 AS DOUBLE) AS total_secs_30d,
    CASE WHEN plays30 > 0 THEN CAST(n100 AS DOUBLE) / CAST(plays30 AS DOUBLE) ELSE 0.0 END AS completion_ratio_30d,
    CASE WHEN b > 0 THEN (b - a) / b ELSE 0.0 END AS engagement_drop_ratio,
    CAST(CAST({reference_date} - last_date AS BIGINT) AS DOUBLE) AS days_since_last_listen
FROM agg
