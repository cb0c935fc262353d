-- Ten labelled users with their member city, by msno (byte order), label and city.
SELECT c.msno, c.is_churn, m.city
FROM churn_labels c LEFT JOIN members m ON m.msno = c.msno
ORDER BY c.msno COLLATE "C" ASC, c.is_churn ASC NULLS FIRST, m.city ASC NULLS FIRST
LIMIT 10
