-- Alert settings: id and half-life days, null read as 0.
SELECT id, coalesce(damping_days, 0)::BIGINT AS damping_days FROM alert_events
