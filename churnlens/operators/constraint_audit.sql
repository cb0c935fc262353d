-- Violations of declared keys, NOT NULL rules and length limits.
SELECT 'members.msno not null' AS rule, count(*) FILTER (WHERE msno IS NULL) AS violations FROM members
UNION ALL SELECT 'members.msno unique', count(msno) - count(DISTINCT msno) FROM members
UNION ALL SELECT 'churn_labels.msno unique', count(msno) - count(DISTINCT msno) FROM churn_labels
UNION ALL SELECT 'churn_labels.msno length', count(*) FILTER (WHERE length(msno) > 255) FROM churn_labels
UNION ALL SELECT 'members.msno length', count(*) FILTER (WHERE length(msno) > 255) FROM members
UNION ALL SELECT 'payment_txns.msno length', count(*) FILTER (WHERE length(msno) > 255) FROM payment_txns
UNION ALL SELECT 'user_logs.msno length', count(*) FILTER (WHERE length(msno) > 255) FROM user_logs
UNION ALL SELECT 'members.gender length', count(*) FILTER (WHERE length(gender) > 20) FROM members
