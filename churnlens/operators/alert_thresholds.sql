-- What each alert threshold would have caught, per model version.
WITH p AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY msno, snapshot_date, model_version
                               ORDER BY created_at DESC, prediction_id DESC) = 1
),
o AS (
    SELECT * FROM label_feedback
    QUALIFY row_number() OVER (PARTITION BY msno, snapshot_date
                               ORDER BY feedback_date DESC, created_at DESC, feedback_id DESC) = 1
),
pairs AS (
    SELECT p.model_version, p.churn_probability AS score, o.actual_churn = 1 AS churned
    FROM p JOIN o ON p.msno = o.msno AND p.snapshot_date = o.snapshot_date
)
SELECT model_version, CAST(t AS INTEGER) AS threshold_pct,
       count(*) FILTER (WHERE score >= t::DOUBLE / 100) AS contacted,
       count(*) FILTER (WHERE score >= t::DOUBLE / 100 AND churned) AS caught,
       count(*) FILTER (WHERE score >= t::DOUBLE / 100 AND churned)
           / nullif(count(*) FILTER (WHERE score >= t::DOUBLE / 100), 0) AS precision,
       count(*) FILTER (WHERE score >= t::DOUBLE / 100 AND churned) / nullif(count(*) FILTER (WHERE churned), 0) AS recall
FROM pairs CROSS JOIN range(5, 100, 5) levels(t)
GROUP BY ALL
