-- Mean clipped logistic loss of the stand-in score.
WITH snap AS ({snapshot}),
s AS (SELECT is_churn AS y,
             least(greatest(CAST((20 * had_cancel + 30 * (1 - latest_is_auto_renew) + 30 - listen_days_30d
                      + least(transaction_count, 20)) AS DOUBLE) / 100, 2.220446049250313e-16),
                   1 - 2.220446049250313e-16) AS p
      FROM snap WHERE is_churn IS NOT NULL)
SELECT avg(CASE WHEN y = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS logloss, count(*) AS rows FROM s
