-- Exact medians of the numeric features over unfilled labelled snapshot rows.
WITH mf AS ({member_features}), tf AS ({transaction_features}), lf AS ({log_features}),
u AS (
    SELECT mf.age, lf.listen_days_7d, lf.listen_days_14d, lf.listen_days_30d, lf.num_25_30d, lf.num_50_30d,
           lf.num_100_30d, lf.total_secs_30d, lf.completion_ratio_30d, lf.engagement_drop_ratio,
           lf.days_since_last_listen, tf.transaction_count, tf.service_months, tf.latest_is_auto_renew, tf.had_cancel
    FROM churn_labels c
    LEFT JOIN mf ON mf.msno = c.msno LEFT JOIN tf ON tf.msno = c.msno LEFT JOIN lf ON lf.msno = c.msno
    WHERE c.is_churn IS NOT NULL
),
l AS (UNPIVOT u ON COLUMNS(*) INTO NAME feature VALUE value),
n AS (SELECT count(*) AS total FROM u)
SELECT f.feature, m.median, n.total - coalesce(m.cnt, 0) AS filled
FROM (VALUES ('age'), ('listen_days_7d'), ('listen_days_14d'), ('listen_days_30d'), ('num_25_30d'),
             ('num_50_30d'), ('num_100_30d'), ('total_secs_30d'), ('completion_ratio_30d'),
             ('engagement_drop_ratio'), ('days_since_last_listen'), ('transaction_count'),
             ('service_months'), ('latest_is_auto_renew'), ('had_cancel')) f(feature)
CROSS JOIN n
LEFT JOIN (SELECT feature, median(value) AS median, count(*) AS cnt FROM l GROUP BY feature) m
       ON m.feature = f.feature
