-- Log rows failing each quality check.
WITH l AS (
    SELECT *, CASE WHEN regexp_full_match("date", '[0-9]{8}') THEN try_strptime("date", '%Y%m%d')::DATE END AS d
    FROM user_logs
),
c AS (
    SELECT count(*) FILTER (WHERE msno IS NULL) AS null_msno,
           count(*) FILTER (WHERE "date" IS NULL) AS null_date,
           count(*) FILTER (WHERE "date" IS NOT NULL AND d IS NULL) AS bad_date,
           count(*) FILTER (WHERE num_25 IS NULL OR num_50 IS NULL OR num_75 IS NULL OR num_985 IS NULL
                                  OR num_100 IS NULL OR num_unq IS NULL) AS null_counter,
           count(*) FILTER (WHERE total_secs IS NULL OR isnan(total_secs) OR total_secs < 0) AS bad_seconds,
           count(*) FILTER (WHERE d > DATE '{future_cutoff}') AS future_date
    FROM l
)
SELECT 'null_msno' AS check_name, null_msno AS rows FROM c
UNION ALL SELECT 'null_date', null_date FROM c
UNION ALL SELECT 'bad_date', bad_date FROM c
UNION ALL SELECT 'null_counter', null_counter FROM c
UNION ALL SELECT 'bad_seconds', bad_seconds FROM c
UNION ALL SELECT 'future_date', future_date FROM c
