-- Per stored day partition, its 100 most frequent words longer than one character.
WITH c AS (
  SELECT year, month, day, word AS token, count(*)::BIGINT AS count
  FROM hot_words WHERE length(word) > 1 GROUP BY year, month, day, word
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month, day ORDER BY count DESC, token ASC) AS rank FROM c
)
SELECT year, month, day, rank::INT AS rank, token, count FROM r WHERE rank <= 100
