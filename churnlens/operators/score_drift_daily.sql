-- Daily volume and level of logged scores per model version.
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, model_version,
       count(*) AS predictions, count(DISTINCT msno) AS users, avg(churn_probability) AS mean_probability,
       avg(CASE WHEN churn_label = 1 THEN 1.0 ELSE 0.0 END) AS positive_share,
       avg(CASE WHEN churn_probability > 0.70 THEN 1.0 ELSE 0.0 END) AS high_share
FROM prediction_log GROUP BY 1, 2
