-- The 15 highest stand-in scores (ties broken by msno), rounded and labelled.
WITH snap AS ({snapshot}),
s AS (SELECT *, CAST((20 * had_cancel + 30 * (1 - latest_is_auto_renew) + 30 - listen_days_30d
                      + least(transaction_count, 20)) AS DOUBLE) / 100 AS p FROM snap),
top AS (SELECT * FROM s ORDER BY p DESC, msno COLLATE "C" LIMIT 15),
b AS (SELECT *, CASE WHEN p > -0.01 AND p <= 0.40 THEN 'low'
                     WHEN p > 0.40 AND p <= 0.70 THEN 'medium'
                     WHEN p > 0.70 AND p <= 1.0 THEN 'high' END AS band FROM top)
SELECT msno, band AS risk_band,
       CASE band WHEN 'high' THEN 'Nguy cơ cao' WHEN 'medium' THEN 'Cần theo dõi' WHEN 'low' THEN 'Ổn định'
                 ELSE 'Chưa phân loại' END AS risk_band_label,
       round_even(p, 4) AS churn_probability,
       CASE WHEN city IN ('unknown', '') THEN 'Chưa rõ' ELSE city END AS city,
       CASE lower(trim(gender)) WHEN 'male' THEN 'Nam' WHEN 'female' THEN 'Nữ' WHEN 'unknown' THEN 'Chưa rõ'
                                WHEN '' THEN 'Chưa rõ' ELSE gender END AS gender,
       listen_days_30d, round_even(engagement_drop_ratio, 4) AS engagement_drop_ratio,
       transaction_count, round_even(service_months, 2) AS service_months, had_cancel
FROM b
