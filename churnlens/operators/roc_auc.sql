-- Exact ROC AUC of the stand-in score (rank-sum with mid-ranks for ties).
WITH snap AS ({snapshot}),
s AS (SELECT is_churn AS y, CAST((20 * had_cancel + 30 * (1 - latest_is_auto_renew) + 30 - listen_days_30d
                      + least(transaction_count, 20)) AS DOUBLE) / 100 AS p
      FROM snap WHERE is_churn IS NOT NULL),
r AS (SELECT y, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS midrank FROM s),
a AS (SELECT count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg,
             sum(midrank) FILTER (WHERE y = 1) AS rs FROM r)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN (rs - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc,
       pos AS positives, neg AS negatives
FROM a
