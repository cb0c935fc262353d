-- Payment features per user at the reference date.
WITH tx AS (
    SELECT
        msno,
        payment_method_id AS method,
        CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}')
             THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS txn_date,
        CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}')
             THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS expire_date,
        coalesce(is_cancel, 0) AS cancel,
        coalesce(is_auto_renew, 0) AS renew
    FROM payment_txns
),
summary AS (
    SELECT msno, count(*) AS n, min(txn_date) AS first_txn, max(expire_date) AS last_expire,
           max(cancel) AS cancel
    FROM tx GROUP BY msno
),
methods AS (
    SELECT msno, method, count(*) AS n FROM tx GROUP BY msno, method
),
dominant AS (
    SELECT msno, method FROM (
        SELECT msno, method,
               row_number() OVER (PARTITION BY msno ORDER BY n DESC, method ASC NULLS FIRST) AS rn
        FROM methods) WHERE rn = 1
),
latest AS (
    SELECT msno, renew FROM (
        SELECT msno, renew,
               row_number() OVER (PARTITION BY msno ORDER BY txn_date DESC NULLS FIRST, renew DESC) AS rn
        FROM tx) WHERE rn = 1
)
SELECT
    s.msno,
    CAST(s.n AS DOUBLE) AS transaction_count,
    CASE WHEN s.first_txn IS NOT NULL
         THEN CAST(coalesce(s.last_expire, {reference_date}) - s.first_txn AS DOUBLE) / 30.0
         ELSE 0.0 END AS service_months,
    CAST(s.cancel AS DOUBLE) AS had_cancel,
    CAST(l.renew AS DOUBLE) AS latest_is_auto_renew,
    coalesce(CAST(d.method AS VARCHAR), 'unknown') AS dominant_payment_method
FROM summary s
JOIN dominant d ON d.msno IS NOT DISTINCT FROM s.msno
JOIN latest l ON l.msno IS NOT DISTINCT FROM s.msno
