-- Logged predictions per UTC hour and model version.
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, model_version,
       count(*) AS predictions, avg(churn_probability) AS mean_probability,
       count(*) FILTER (WHERE churn_label = 1) AS positives
FROM prediction_log GROUP BY 1, 2
