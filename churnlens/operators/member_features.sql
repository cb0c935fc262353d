-- Member profiles cleaned into city, age and gender.
SELECT
    msno,
    coalesce(CAST(city AS VARCHAR), 'unknown') AS city,
    CASE WHEN bd BETWEEN 10 AND 100 THEN CAST(bd AS DOUBLE) END AS age,
    CASE WHEN lower(gender) IN ('male', 'female') THEN lower(gender) ELSE 'unknown' END AS gender
FROM members
