-- Per model version: agreement of latest predictions with latest outcomes.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msno, snapshot_date, model_version
                                               ORDER BY created_at DESC, prediction_id DESC) AS rn
                   FROM prediction_log) WHERE rn = 1
),
o AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msno, snapshot_date
                                               ORDER BY feedback_date DESC, created_at DESC, feedback_id DESC) AS rn
                   FROM label_feedback) WHERE rn = 1
),
pairs AS (
    SELECT p.model_version, p.churn_probability AS s, p.churn_label, o.actual_churn AS y
    FROM p JOIN o ON p.msno = o.msno AND p.snapshot_date = o.snapshot_date
),
r AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY s)
              + (count(*) OVER (PARTITION BY model_version, s) - 1) / 2.0 AS midrank
    FROM pairs
),
a AS (
    SELECT model_version, count(*) AS pairs, count(*) FILTER (WHERE y = 1) AS positives,
           count(*) FILTER (WHERE y <> 1) AS negatives, sum(midrank) FILTER (WHERE y = 1) AS rs,
           avg(CASE WHEN y = 1 THEN -ln(least(greatest(s, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
                    ELSE -ln(1 - least(greatest(s, 2.220446049250313e-16), 1 - 2.220446049250313e-16)) END) AS logloss,
           avg(CASE WHEN churn_label = y THEN 1.0 ELSE 0.0 END) AS accuracy
    FROM r GROUP BY model_version
)
SELECT model_version, pairs, positives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rs - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc,
       logloss, accuracy
FROM a
