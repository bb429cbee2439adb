-- Kept indications whose alert is not configured or whose score rule is unknown.
WITH k AS (
  SELECT event_id, list_filter(indications, lambda x: x IS NOT NULL AND x.id IS NOT NULL) AS kept FROM event_documents
), u AS (SELECT event_id, unnest(kept) AS ind FROM k),
p AS (
  SELECT 'unknown_alert' AS problem, ind.alertEventId AS key, event_id FROM u
  WHERE ind.alertEventId IS NULL OR ind.alertEventId NOT IN (SELECT id FROM alert_events)
  UNION ALL
  SELECT 'unknown_rule', ind.scoreRuleId, event_id FROM u
  WHERE ind.scoreRuleId IS NULL OR ind.scoreRuleId NOT IN (SELECT id FROM indication_rules)
)
SELECT problem, key, count(*)::BIGINT AS indications, count(DISTINCT event_id)::BIGINT AS documents
FROM p GROUP BY problem, key
