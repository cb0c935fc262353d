-- One-hot slots: categories of each categorical in code-point order.
WITH snap AS ({snapshot}),
l AS (
    SELECT 'city' AS feature, city AS category FROM snap WHERE is_churn IS NOT NULL
    UNION SELECT 'gender', gender FROM snap WHERE is_churn IS NOT NULL
    UNION SELECT 'dominant_payment_method', dominant_payment_method FROM snap WHERE is_churn IS NOT NULL
)
SELECT feature, category,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY category COLLATE "C") - 1 AS INTEGER) AS slot
FROM l
