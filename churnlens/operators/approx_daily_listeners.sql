-- Exact distinct listeners per parsed date (the estimate must lie within 5%).
SELECT d AS "date", count(DISTINCT msno) AS listeners
FROM (SELECT msno, CASE WHEN regexp_full_match("date", '[0-9]{8}') THEN try_strptime("date", '%Y%m%d')::DATE END AS d
      FROM user_logs)
WHERE msno IS NOT NULL AND d IS NOT NULL
GROUP BY d
