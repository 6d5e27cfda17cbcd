-- One alert per distinct bar landing more than three days after its date.
SELECT ticker, date, source, loaded_at, floor((epoch_us(loaded_at) - (date - DATE '1970-01-01')::BIGINT * 86400000000) / 86400000000)::INT AS delay_days
FROM (SELECT DISTINCT * FROM bars) b
WHERE (epoch_us(loaded_at) - (date - DATE '1970-01-01')::BIGINT * 86400000000) > 3 * 86400000000
