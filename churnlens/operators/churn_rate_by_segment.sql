-- Labelled users, churned users and churn rate per report segment value.
WITH snap AS ({snapshot}),
l AS (SELECT * FROM snap WHERE is_churn IS NOT NULL),
s AS (
    SELECT 'gender' AS segment, gender AS value, is_churn FROM l
    UNION ALL SELECT 'city', city, is_churn FROM l
    UNION ALL SELECT 'payment_method', dominant_payment_method, is_churn FROM l
)
SELECT segment, value, count(*) AS users, count(*) FILTER (WHERE is_churn = 1) AS churned,
       count(*) FILTER (WHERE is_churn = 1) / count(*) AS churn_rate
FROM s GROUP BY 1, 2
