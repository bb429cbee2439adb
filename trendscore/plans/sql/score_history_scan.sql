-- Stored scores of the 365 days ending on D.
SELECT alert_event_id, day, raw_score, score FROM alert_daily_scores
WHERE day > TIMESTAMP '2017-06-30 00:00:00' - INTERVAL 365 DAY AND day <= TIMESTAMP '2017-06-30 00:00:00'
