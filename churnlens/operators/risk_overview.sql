-- Users per risk band of the stand-in score, with shares of all users.
WITH snap AS ({snapshot}),
s AS ({stand_in}),
bands(risk_band) AS (VALUES ('high'), ('medium'), ('low')),
t AS (SELECT count(*) AS total FROM s)
SELECT b.risk_band, count(s.msno) AS count,
       CASE WHEN t.total > 0 THEN round_even(count(s.msno) * 100.0 / t.total, 2) ELSE 0.0 END AS pct
FROM bands b CROSS JOIN t LEFT JOIN s ON s.risk_band = b.risk_band
GROUP BY b.risk_band, t.total
