-- The filled feature snapshot: labels left-joined to member, payment and log features.
WITH mf AS ({member_features}),
tf AS ({transaction_features}),
lf AS ({log_features}),
j AS (
    SELECT c.msno, c.is_churn, {reference_date} AS snapshot_date,
           mf.city, mf.age, mf.gender,
           tf.transaction_count, tf.service_months, tf.had_cancel, tf.latest_is_auto_renew,
           tf.dominant_payment_method,
           lf.listen_days_7d, lf.listen_days_14d, lf.listen_days_30d, lf.num_25_30d, lf.num_50_30d,
           lf.num_100_30d, lf.total_secs_30d, lf.completion_ratio_30d, lf.engagement_drop_ratio,
           lf.days_since_last_listen
    FROM churn_labels c
    LEFT JOIN mf ON mf.msno = c.msno
    LEFT JOIN tf ON tf.msno = c.msno
    LEFT JOIN lf ON lf.msno = c.msno
)
SELECT msno, CAST(is_churn AS TINYINT) AS is_churn, CAST(snapshot_date AS DATE) AS snapshot_date,
       coalesce(age, 0.0) AS age,
       coalesce(listen_days_7d, 0.0) AS listen_days_7d,
       coalesce(listen_days_14d, 0.0) AS listen_days_14d,
       coalesce(listen_days_30d, 0.0) AS listen_days_30d,
       coalesce(num_25_30d, 0.0) AS num_25_30d,
       coalesce(num_50_30d, 0.0) AS num_50_30d,
       coalesce(num_100_30d, 0.0) AS num_100_30d,
       coalesce(total_secs_30d, 0.0) AS total_secs_30d,
       coalesce(completion_ratio_30d, 0.0) AS completion_ratio_30d,
       coalesce(engagement_drop_ratio, 0.0) AS engagement_drop_ratio,
       coalesce(days_since_last_listen, 0.0) AS days_since_last_listen,
       coalesce(transaction_count, 0.0) AS transaction_count,
       coalesce(service_months, 0.0) AS service_months,
       coalesce(latest_is_auto_renew, 0.0) AS latest_is_auto_renew,
       coalesce(had_cancel, 0.0) AS had_cancel,
       coalesce(city, 'unknown') AS city,
       coalesce(gender, 'unknown') AS gender,
       coalesce(dominant_payment_method, 'unknown') AS dominant_payment_method
FROM j
