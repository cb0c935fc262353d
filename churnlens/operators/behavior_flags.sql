-- Users per churn warning sign, with shares of all users.
WITH snap AS ({snapshot}),
t AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE listen_days_30d <= 0) AS inactive_30d,
             count(*) FILTER (WHERE engagement_drop_ratio >= 0.50) AS strong_drop,
             count(*) FILTER (WHERE had_cancel > 0) AS had_cancel
      FROM snap),
u AS (
    SELECT 'inactive_30d' AS flag, inactive_30d AS count, total FROM t
    UNION ALL SELECT 'strong_drop', strong_drop, total FROM t
    UNION ALL SELECT 'had_cancel', had_cancel, total FROM t
)
SELECT flag, count, CASE WHEN total > 0 THEN round_even(count * 100.0 / total, 2) ELSE 0.0 END AS pct FROM u
