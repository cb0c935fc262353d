-- Rows copied into each typed table, with the typed tables' column counts.
SELECT 'churn_labels' AS table_name, 2 AS column_count, count(*) AS rows_copied FROM churn_labels
UNION ALL SELECT 'members', 6, count(*) FROM members
UNION ALL SELECT 'payment_txns', 9, count(*) FROM payment_txns
UNION ALL SELECT 'user_logs', 9, count(*) FROM user_logs
