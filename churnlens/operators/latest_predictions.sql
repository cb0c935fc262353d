-- Each user's latest logged prediction (latest created_at, then highest id).
SELECT msno, prediction_id, snapshot_date, churn_probability, churn_label, model_version, request_source, created_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY msno ORDER BY created_at DESC, prediction_id DESC) AS rn
    FROM prediction_log
) WHERE rn = 1
