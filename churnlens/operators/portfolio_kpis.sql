-- Headline figures of the report over the stand-in score.
WITH snap AS ({snapshot}),
s AS (SELECT *, CAST((20 * had_cancel + 30 * (1 - latest_is_auto_renew) + 30 - listen_days_30d
                      + least(transaction_count, 20)) AS DOUBLE) / 100 AS p FROM snap),
a AS (
    SELECT count(*) AS total_users, avg(p) AS avg_p, avg(age) FILTER (WHERE age > 0) AS avg_age,
           count(*) FILTER (WHERE latest_is_auto_renew > 0) AS auto_renew_users,
           max(snapshot_date) AS snapshot_date,
           count(*) FILTER (WHERE p > 0.70) AS high, count(*) FILTER (WHERE listen_days_30d <= 0) AS inactive
    FROM s
)
SELECT total_users, round_even(avg_p, 4) AS avg_churn_probability,
       coalesce(round_even(avg_age, 2), 0.0) AS avg_age, auto_renew_users, snapshot_date,
       round_even(high * 100.0 / total_users, 2) AS high_risk_pct,
       round_even(inactive * 100.0 / total_users, 2) AS inactive_pct,
       round_even(auto_renew_users * 100.0 / total_users, 2) AS auto_renew_pct
FROM a
