-- One row per kept (non-null, id-bearing) indication with its position among kept ones.
WITH k AS (
  SELECT event_id, pub_date, list_filter(indications, lambda x: x IS NOT NULL AND x.id IS NOT NULL) AS kept
  FROM event_documents
), u AS (
  SELECT event_id, pub_date, unnest(kept) AS ind, unnest(range(len(kept))) AS pos FROM k
)
SELECT event_id, pos::INT AS pos, try_strptime(pub_date, '%Y-%m-%d %H:%M:%S') AS pub_date,
       ind.alertEventId AS alert_event_id, ind.scoreRuleId AS score_rule_id
FROM u
