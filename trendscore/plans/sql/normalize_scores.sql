-- Each stored raw score mapped onto 0-100 against its own trailing-year thresholds.
WITH s AS (SELECT row_number() OVER () AS rid, * FROM alert_daily_scores),
j AS (
  SELECT a.rid, a.alert_event_id, a.day, a.raw_score AS raw, b.raw_score,
         row_number() OVER (PARTITION BY a.rid ORDER BY b.raw_score DESC) AS rn,
         count(*) OVER (PARTITION BY a.rid) AS n
  FROM s a JOIN s b
    ON a.alert_event_id = b.alert_event_id AND b.day > a.day - INTERVAL 365 DAY AND b.day <= a.day
), t AS (
  SELECT alert_event_id, day, raw,
         max(raw_score) FILTER (WHERE rn = greatest(1, (2 * n + 5) // 10)) AS s1,
         max(raw_score) FILTER (WHERE rn = greatest(1, (n + 10) // 20)) AS s2,
         max(raw_score) AS smax
  FROM j GROUP BY rid, alert_event_id, day, raw, n
), v AS (
  SELECT alert_event_id, day, raw,
         CASE WHEN raw >= 0 AND raw <= s1 THEN raw / nullif(s1, 0) * 60
              WHEN raw > s1 AND raw <= s2 THEN (raw - s1) / nullif(s2 - s1, 0) * 20 + 60
              ELSE (raw - s2) / nullif(smax - s2, 0) * 20 + 80 END AS x
  FROM t
)
SELECT alert_event_id, day, raw AS raw_score,
       round(least(coalesce(x, 0), 100)::VARCHAR::DECIMAL(38, 18), 0)::INT AS score
FROM v
