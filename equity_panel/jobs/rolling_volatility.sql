-- Annualised sample volatility of one-day returns over 21 and 63 rows.
WITH r AS ({{daily_returns}})
SELECT ticker, date,
       CASE WHEN count(return_1) OVER w21 = 21 THEN stddev_samp(return_1) OVER w21 * sqrt(252) END AS vol_21,
       CASE WHEN count(return_1) OVER w63 = 63 THEN stddev_samp(return_1) OVER w63 * sqrt(252) END AS vol_63
FROM r
WINDOW w21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
       w63 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
