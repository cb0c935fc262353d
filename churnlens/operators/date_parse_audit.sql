-- Missing and unparseable YYYYMMDD values per raw date column.
WITH v AS (
    SELECT 'members' AS table_name, 'registration_init_time' AS column_name, registration_init_time AS txt FROM members
    UNION ALL SELECT 'payment_txns', 'transaction_date', transaction_date FROM payment_txns
    UNION ALL SELECT 'payment_txns', 'membership_expire_date', membership_expire_date FROM payment_txns
    UNION ALL SELECT 'user_logs', 'date', "date" FROM user_logs
),
p AS (
    SELECT table_name, column_name, txt,
           CASE WHEN regexp_full_match(txt, '[0-9]{8}') THEN try_strptime(txt, '%Y%m%d')::DATE END AS d
    FROM v
)
SELECT table_name, column_name, count(*) AS rows,
       count(*) FILTER (WHERE txt IS NULL) AS missing,
       count(*) FILTER (WHERE txt IS NOT NULL AND d IS NULL) AS unparseable,
       min(d) AS min_date, max(d) AS max_date
FROM p GROUP BY table_name, column_name
