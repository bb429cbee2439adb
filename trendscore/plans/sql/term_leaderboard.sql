-- Every stored word ranked by count, ties by word in code-point order, null last.
WITH c AS (SELECT word AS token, count(*)::BIGINT AS count FROM hot_words GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, token ASC NULLS LAST)::INT AS rank, token, count FROM c
