-- Per-user daily listening totals over every parsed, keyed log row.
WITH l AS (
    SELECT msno, CASE WHEN regexp_full_match("date", '[0-9]{8}') THEN try_strptime("date", '%Y%m%d')::DATE END AS d,
           num_25, num_50, num_75, num_985, num_100, num_unq, total_secs
    FROM user_logs
)
SELECT msno, d AS "date", count(*) AS rows,
       CAST(sum(coalesce(num_25, 0)) AS BIGINT) AS num_25, CAST(sum(coalesce(num_50, 0)) AS BIGINT) AS num_50,
       CAST(sum(coalesce(num_75, 0)) AS BIGINT) AS num_75, CAST(sum(coalesce(num_985, 0)) AS BIGINT) AS num_985,
       CAST(sum(coalesce(num_100, 0)) AS BIGINT) AS num_100, CAST(sum(coalesce(num_unq, 0)) AS BIGINT) AS num_unq,
       coalesce(sum(CASE WHEN NOT isnan(total_secs) THEN total_secs END), 0.0) AS total_secs
FROM l WHERE msno IS NOT NULL AND d IS NOT NULL
GROUP BY msno, d
