-- The 100 most frequent stored words longer than one character.
WITH c AS (
  SELECT word AS token, count(*)::BIGINT AS count FROM hot_words WHERE length(word) > 1 GROUP BY word
)
SELECT row_number() OVER (ORDER BY count DESC, token ASC)::INT AS rank, token, count
FROM c ORDER BY count DESC, token ASC LIMIT 100
