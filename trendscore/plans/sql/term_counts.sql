-- Occurrences of every stored word, null as its own group.
SELECT word AS token, count(*)::BIGINT AS count FROM hot_words GROUP BY word
