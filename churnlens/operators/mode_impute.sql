-- Most frequent value (ties to the smallest) of each categorical over unfilled labelled rows.
WITH mf AS ({member_features}), tf AS ({transaction_features}),
u AS (
    SELECT mf.city, mf.gender, tf.dominant_payment_method
    FROM churn_labels c LEFT JOIN mf ON mf.msno = c.msno LEFT JOIN tf ON tf.msno = c.msno
    WHERE c.is_churn IS NOT NULL
),
l AS (UNPIVOT u ON COLUMNS(*) INTO NAME feature VALUE value),
c AS (SELECT feature, value, count(*) AS cnt FROM l GROUP BY 1, 2),
best AS (SELECT feature, value AS mode FROM (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY cnt DESC, value COLLATE "C") AS rn FROM c) WHERE rn = 1),
n AS (SELECT count(*) AS total FROM u),
present AS (SELECT feature, count(*) AS cnt FROM l GROUP BY 1)
SELECT f.feature, b.mode, n.total - coalesce(p.cnt, 0) AS filled
FROM (VALUES ('city'), ('gender'), ('dominant_payment_method')) f(feature)
CROSS JOIN n
LEFT JOIN best b ON b.feature = f.feature
LEFT JOIN present p ON p.feature = f.feature
