-- Annualised Sharpe ratio of daily excess returns per ticker and year.
WITH e AS ({{excess_returns}}),
a AS (
    SELECT ticker, year(date) AS year, count(*) AS n_days, avg(excess_return) AS mean_excess,
           stddev_samp(excess_return) AS sd
    FROM e WHERE excess_return IS NOT NULL
    GROUP BY 1, 2
)
SELECT ticker, year, n_days, mean_excess,
       CASE WHEN n_days >= 2 THEN sd END AS vol,
       CASE WHEN n_days >= 20 AND sd IS NOT NULL AND sd <> 0 THEN mean_excess / sd * sqrt(252) END AS sharpe
FROM a
