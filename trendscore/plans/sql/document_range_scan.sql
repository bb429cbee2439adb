-- Documents published in (lo, hi] with their indication counts.
SELECT event_id, try_strptime(pub_date, '%Y-%m-%d %H:%M:%S') AS pub_date,
       coalesce(len(indications), 0)::INT AS n_indications
FROM event_documents
WHERE try_strptime(pub_date, '%Y-%m-%d %H:%M:%S') > TIMESTAMP '2018-12-31 00:00:00'
  AND try_strptime(pub_date, '%Y-%m-%d %H:%M:%S') <= TIMESTAMP '2019-03-15 00:00:00'
