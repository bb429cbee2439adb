-- Per alert: history rows in (D - 365 days, D], largest raw score, 20 % and 5 % ranks.
WITH h AS (
  SELECT * FROM alert_daily_scores
  WHERE day > TIMESTAMP '2017-12-31 00:00:00' - INTERVAL 365 DAY AND day <= TIMESTAMP '2017-12-31 00:00:00'
)
SELECT alert_event_id, count(*)::BIGINT AS n, max(raw_score) AS smax,
       greatest(1, (2 * count(*) + 5) // 10)::INT AS k1,
       greatest(1, (count(*) + 10) // 20)::INT AS k2
FROM h GROUP BY alert_event_id
