-- Weekly listening activity over keyed, parsed log rows.
WITH l AS (
    SELECT msno, CASE WHEN regexp_full_match("date", '[0-9]{8}') THEN try_strptime("date", '%Y%m%d')::DATE END AS d,
           num_100, CASE WHEN NOT isnan(total_secs) THEN total_secs END AS secs
    FROM user_logs
)
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, count(DISTINCT msno) AS active_users,
       count(*) AS log_rows, CAST(coalesce(sum(num_100), 0) AS BIGINT) AS full_plays,
       coalesce(sum(secs), 0.0) / 3600.0 AS listening_hours
FROM l WHERE msno IS NOT NULL AND d IS NOT NULL GROUP BY 1
