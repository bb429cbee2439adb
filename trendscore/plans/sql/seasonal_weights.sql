-- Weight of the first matching time rule for each alert and month-day, 0 without a match.
WITH tr AS (
  SELECT rule_seq, alert_event_id, coalesce(base_score, 0) * coalesce(weight, 0.0) AS wt,
         json_transform(element_rule, '[["VARCHAR"]]') AS rs
  FROM element_rules WHERE element_type = 'Time'
), r AS (SELECT rule_seq, alert_event_id, wt, unnest(rs) AS p FROM tr),
md AS (SELECT strftime(d, '%m-%d') AS month_day FROM range(DATE '2000-01-01', DATE '2001-01-01', INTERVAL 1 DAY) t(d)),
al AS (SELECT DISTINCT alert_event_id FROM tr),
hits AS (
  SELECT r.alert_event_id, md.month_day, arg_min(r.wt, r.rule_seq) AS wt
  FROM r JOIN md ON md.month_day >= r.p[1] AND md.month_day <= r.p[2]
  GROUP BY r.alert_event_id, md.month_day
)
SELECT al.alert_event_id, md.month_day, coalesce(hits.wt, 0.0) AS wt
FROM al CROSS JOIN md LEFT JOIN hits ON hits.alert_event_id = al.alert_event_id AND hits.month_day = md.month_day
