-- Members whose standing expiry falls within two days, and whether they failed to renew in 30 days.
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
standing AS (
    SELECT msno, expires FROM p WHERE paid < DATE '{first}'
    QUALIFY row_number() OVER (PARTITION BY msno ORDER BY paid DESC, cancelled DESC, expires DESC) = 1
)
SELECT s.msno, s.expires AS membership_expire_date,
       CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.msno = s.msno AND NOT p.cancelled AND p.expires > s.expires
                                           AND p.paid BETWEEN DATE '{first}' AND s.expires + 30)
            THEN 0 ELSE 1 END AS is_churn
FROM standing s WHERE s.expires BETWEEN DATE '{first}' AND DATE '{last}'
