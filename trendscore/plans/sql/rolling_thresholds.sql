-- For every stored row, thresholds over its alert's rows in the 365 days ending on its day.
WITH s AS (SELECT row_number() OVER () AS rid, * FROM alert_daily_scores),
j AS (
  SELECT a.rid, a.alert_event_id, a.day, b.raw_score,
         row_number() OVER (PARTITION BY a.rid ORDER BY b.raw_score DESC) AS rn,
         count(*) OVER (PARTITION BY a.rid) AS n
  FROM s a JOIN s b
    ON a.alert_event_id = b.alert_event_id AND b.day > a.day - INTERVAL 365 DAY AND b.day <= a.day
)
SELECT alert_event_id, day, n::BIGINT AS n,
       max(raw_score) FILTER (WHERE rn = greatest(1, (2 * n + 5) // 10)) AS s1,
       max(raw_score) FILTER (WHERE rn = greatest(1, (n + 10) // 20)) AS s2,
       max(raw_score) AS smax
FROM j GROUP BY rid, alert_event_id, day, n
