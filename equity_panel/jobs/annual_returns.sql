-- Daily returns compounded into calendar years per ticker.
WITH r AS ({{daily_returns}})
SELECT ticker, year(date) AS year, product(1 + return_1) - 1 AS annual_return, count(*) AS n_days
FROM r WHERE return_1 IS NOT NULL
GROUP BY 1, 2
