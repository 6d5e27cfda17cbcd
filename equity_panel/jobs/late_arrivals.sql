-- Bars landed more than three days late per source and month, with the longest delay.
SELECT source, year(date) AS year, month(date) AS month, count(*) AS n_late,
       max(floor((epoch_us(loaded_at) - (date - DATE '1970-01-01')::BIGINT * 86400000000) / 86400000000))::INT AS max_delay_days
FROM bars
WHERE (epoch_us(loaded_at) - (date - DATE '1970-01-01')::BIGINT * 86400000000) > 3 * 86400000000
GROUP BY 1, 2, 3
