-- Stand-in score, band and decision for every snapshot row.
WITH snap AS ({snapshot}),
s AS (
    SELECT msno, CAST((20 * had_cancel + 30 * (1 - latest_is_auto_renew) + 30 - listen_days_30d
                       + least(transaction_count, 20)) AS DOUBLE) / 100 AS churn_probability
    FROM snap
)
SELECT msno, churn_probability,
       CASE WHEN churn_probability > -0.01 AND churn_probability <= 0.40 THEN 'low'
            WHEN churn_probability > 0.40 AND churn_probability <= 0.70 THEN 'medium'
            WHEN churn_probability > 0.70 AND churn_probability <= 1.0 THEN 'high' END AS risk_band,
       CAST(churn_probability >= 0.5 AS INTEGER) AS churn_prediction
FROM s
