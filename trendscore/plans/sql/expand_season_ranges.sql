-- One row per month-day range of each time rule.
WITH t AS (
  SELECT rule_seq, alert_event_id, json_transform(element_rule, '[["VARCHAR"]]') AS rs
  FROM element_rules WHERE element_type = 'Time'
), u AS (SELECT rule_seq, alert_event_id, unnest(rs) AS p, unnest(range(len(rs))) AS range_pos FROM t)
SELECT rule_seq, alert_event_id, range_pos::INT AS range_pos, p[1] AS range_start, p[2] AS range_end FROM u
