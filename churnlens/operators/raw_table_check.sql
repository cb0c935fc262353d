-- Rows of each raw table.
SELECT 'churn_labels' AS table_name, count(*) AS row_count FROM churn_labels
UNION ALL SELECT 'members', count(*) FROM members
UNION ALL SELECT 'payment_txns', count(*) FROM payment_txns
UNION ALL SELECT 'user_logs', count(*) FROM user_logs
