-- Every document with its text date, element counts and the sorted distinct alerts it names.
SELECT event_id, pub_date,
       coalesce(len(indications), 0)::INT AS n_indications,
       coalesce(list_sum(list_transform(list_filter(indications, lambda x: x IS NOT NULL),
                                        lambda x: coalesce(len(x.rules), 0))), 0)::INT AS n_rules,
       coalesce(list_sort(list_distinct(list_filter(
         list_transform(list_filter(indications, lambda x: x IS NOT NULL), lambda x: x.alertEventId),
         lambda a: a IS NOT NULL))), []::VARCHAR[]) AS alert_ids
FROM event_documents
