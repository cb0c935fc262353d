-- Churn rate per tenure band (months) and auto-renew flag of labelled snapshot users.
WITH snap AS ({snapshot}),
l AS (
    SELECT is_churn, latest_is_auto_renew > 0 AS auto_renew,
           CASE WHEN service_months < 1 THEN '<1' WHEN service_months < 3 THEN '1-3'
                WHEN service_months < 6 THEN '3-6' WHEN service_months < 12 THEN '6-12' ELSE '12+' END AS tenure_band
    FROM snap WHERE is_churn IS NOT NULL
)
SELECT tenure_band, auto_renew, count(*) AS users, count(*) FILTER (WHERE is_churn = 1) AS churned,
       count(*) FILTER (WHERE is_churn = 1) / count(*) AS churn_rate
FROM l GROUP BY 1, 2
