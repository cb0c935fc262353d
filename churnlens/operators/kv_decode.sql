-- Stored feature maps decoded back: per user, the greatest snapshot row, as typed features.
WITH snap AS ({snapshot}),
best AS (SELECT msno, max(struct_pack(snapshot_date := snapshot_date, age := age, listen_days_7d := listen_days_7d, listen_days_14d := listen_days_14d, listen_days_30d := listen_days_30d, num_25_30d := num_25_30d, num_50_30d := num_50_30d, num_100_30d := num_100_30d, total_secs_30d := total_secs_30d, completion_ratio_30d := completion_ratio_30d, engagement_drop_ratio := engagement_drop_ratio, days_since_last_listen := days_since_last_listen, transaction_count := transaction_count, service_months := service_months, latest_is_auto_renew := latest_is_auto_renew, had_cancel := had_cancel, city := city, gender := gender, dominant_payment_method := dominant_payment_method)) AS r FROM snap GROUP BY msno)
SELECT msno,
       r.age AS age,
       r.listen_days_7d AS listen_days_7d,
       r.listen_days_14d AS listen_days_14d,
       r.listen_days_30d AS listen_days_30d,
       r.num_25_30d AS num_25_30d,
       r.num_50_30d AS num_50_30d,
       r.num_100_30d AS num_100_30d,
       r.total_secs_30d AS total_secs_30d,
       r.completion_ratio_30d AS completion_ratio_30d,
       r.engagement_drop_ratio AS engagement_drop_ratio,
       r.days_since_last_listen AS days_since_last_listen,
       r.transaction_count AS transaction_count,
       r.service_months AS service_months,
       r.latest_is_auto_renew AS latest_is_auto_renew,
       r.had_cancel AS had_cancel,
       r.city AS city,
       r.gender AS gender,
       r.dominant_payment_method AS dominant_payment_method
FROM best
