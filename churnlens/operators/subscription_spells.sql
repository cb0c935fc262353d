-- Continuous subscriptions of each user; active days at most 30 days apart belong together.
WITH p AS (
    SELECT msno, paid, expires, cancelled, renews FROM (
        SELECT msno, coalesce(is_cancel, 0) = 1 AS cancelled, coalesce(is_auto_renew, 0) = 1 AS renews,
               CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}')
                    THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS paid,
               CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}')
                    THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS expires
        FROM payment_txns)
    WHERE msno IS NOT NULL AND paid IS NOT NULL AND expires IS NOT NULL
),
days AS (
    SELECT msno, paid, bool_or(renews) AS renews, arg_max(expires, (cancelled, expires)) AS expires
    FROM p GROUP BY msno, paid
),
active AS (
    SELECT msno, paid AS a, renews, least(expires, lead(paid) OVER (PARTITION BY msno ORDER BY paid) - 1) AS b FROM days
    QUALIFY b >= a
),
marked AS (
    SELECT *, coalesce(a - lag(b) OVER (PARTITION BY msno ORDER BY a) > 30, true) AS new FROM active
),
numbered AS (
    SELECT *, sum(new::INT) OVER (PARTITION BY msno ORDER BY a) AS spell FROM marked
),
spells AS (
    SELECT msno, spell::INT AS spell, min(a) AS first_day, max(b) AS last_day, sum(b - a + 1)::BIGINT AS active_days,
           max((new AND renews)::INT) AS auto_renew
    FROM numbered GROUP BY msno, spell
)
SELECT msno, spell, first_day, last_day, active_days,
       (first_day - lag(last_day) OVER (PARTITION BY msno ORDER BY spell))::INT AS days_away
FROM spells
