-- Active, gained and lost members at each of the twelve month ends up to the last one.
WITH p AS (
    SELECT * FROM (
        SELECT msno, coalesce(is_cancel, 0) = 1 AS cancelled,
               CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}')
                    THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS paid,
               CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}')
                    THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS expires
        FROM payment_txns)
    WHERE msno IS NOT NULL AND paid IS NOT NULL AND expires IS NOT NULL
),
months AS (
    SELECT i, last_day(DATE '{last}' - to_months(CAST(12 - i AS INTEGER))) AS month_end FROM range(13) r(i)
),
active AS (
    SELECT i, msno FROM (
        SELECT i, month_end, msno, expires FROM months JOIN p ON paid <= month_end
        QUALIFY row_number() OVER (PARTITION BY i, msno ORDER BY paid DESC, cancelled DESC, expires DESC) = 1)
    WHERE expires >= month_end
),
moves AS (
    SELECT coalesce(a.i, b.i + 1) AS i, a.msno IS NOT NULL AS now, b.msno IS NOT NULL AS before
    FROM active a FULL JOIN active b ON a.i = b.i + 1 AND a.msno = b.msno
)
SELECT m.month_end, count(*) FILTER (WHERE now) AS active, count(*) FILTER (WHERE now AND NOT before) AS gained,
       count(*) FILTER (WHERE before AND NOT now) AS lost,
       count(*) FILTER (WHERE before AND NOT now) / nullif(count(*) FILTER (WHERE before), 0) AS churn_rate
FROM months m LEFT JOIN moves USING (i) WHERE m.i > 0 GROUP BY m.month_end
