-- Per alert: raw scores at the 20 % and 5 % ranks and the maximum of the trailing year.
WITH h AS (
  SELECT * FROM alert_daily_scores
  WHERE day > TIMESTAMP '2017-12-31 00:00:00' - INTERVAL 365 DAY AND day <= TIMESTAMP '2017-12-31 00:00:00'
), r AS (
  SELECT alert_event_id, raw_score,
         row_number() OVER (PARTITION BY alert_event_id ORDER BY raw_score DESC) AS rn,
         count(*) OVER (PARTITION BY alert_event_id) AS n
  FROM h
)
SELECT alert_event_id, n::BIGINT AS n,
       max(raw_score) FILTER (WHERE rn = greatest(1, (2 * n + 5) // 10)) AS s1,
       max(raw_score) FILTER (WHERE rn = greatest(1, (n + 10) // 20)) AS s2,
       max(raw_score) AS smax
FROM r GROUP BY alert_event_id, n
