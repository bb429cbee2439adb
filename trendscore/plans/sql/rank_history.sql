-- History rows of the trailing year numbered by raw score, descending, per alert.
SELECT alert_event_id, day, raw_score,
       row_number() OVER (PARTITION BY alert_event_id ORDER BY raw_score DESC, day DESC)::INT AS rownum
FROM alert_daily_scores
WHERE day > TIMESTAMP '2017-12-31 00:00:00' - INTERVAL 365 DAY AND day <= TIMESTAMP '2017-12-31 00:00:00'
