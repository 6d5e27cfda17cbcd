-- Percentile rank of each ticker's 21-row return per day.
WITH r AS ({{daily_returns}}),
k AS (
    SELECT ticker, date, return_21,
           count(*) OVER (PARTITION BY date) AS n_tickers,
           rank() OVER (PARTITION BY date ORDER BY return_21) AS rk
    FROM r WHERE return_21 IS NOT NULL
)
SELECT ticker, date, return_21, n_tickers,
       CASE WHEN n_tickers = 1 THEN 0.0 ELSE (rk - 1) / (n_tickers - 1) END AS pct_rank
FROM k
