SELECT * FROM trades
WHERE NOT (coalesce(measure = 'VEGA', false) AND (amount IS NULL OR amount = 0))
