-- Base score per kept indication: largest kept rule score, floored at zero.
WITH k AS (
  SELECT event_id, list_filter(indications, lambda x: x IS NOT NULL AND x.id IS NOT NULL) AS kept
  FROM event_documents
), u AS (SELECT event_id, unnest(kept) AS ind, unnest(range(len(kept))) AS pos FROM k)
SELECT event_id, pos::INT AS pos,
       greatest(0.0, coalesce(list_max(list_transform(
         list_filter(ind.rules, lambda r: r IS NOT NULL AND r.id IS NOT NULL),
         lambda r: coalesce(r.score::DOUBLE, 0.0))), 0.0)) AS base
FROM u
