-- Top 100 words longer than one character over the day partitions 2019-03-01 .. 2019-03-31.
WITH c AS (
  SELECT word AS token, count(*)::BIGINT AS count FROM hot_words
  WHERE length(word) > 1 AND (year || '-' || month || '-' || day) BETWEEN '2019-03-01' AND '2019-03-31'
  GROUP BY word
)
SELECT row_number() OVER (ORDER BY count DESC, token ASC)::INT AS rank, token, count
FROM c ORDER BY count DESC, token ASC LIMIT 100
