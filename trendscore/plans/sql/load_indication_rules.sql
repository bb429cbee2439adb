-- Indication rules: id and effect delay days, null read as 0.
SELECT id, coalesce(effect_delay_days, 0)::BIGINT AS effect_delay_days FROM indication_rules
