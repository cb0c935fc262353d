-- Exact distinct users per segment value (the estimate must lie within 5%).
WITH s AS (
    SELECT 'city' AS segment, coalesce(CAST(city AS VARCHAR), 'unknown') AS value, msno FROM members
    UNION ALL
    SELECT 'gender', CASE WHEN lower(gender) IN ('male', 'female') THEN lower(gender) ELSE 'unknown' END, msno FROM members
    UNION ALL
    SELECT 'payment_method', coalesce(CAST(payment_method_id AS VARCHAR), 'unknown'), msno FROM payment_txns
)
SELECT segment, value, count(DISTINCT msno) AS users FROM s WHERE msno IS NOT NULL GROUP BY 1, 2
