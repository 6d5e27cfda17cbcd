-- Equal-weighted mean one-day return per date and its compounded level.
WITH r AS ({{daily_returns}}),
d AS (
    SELECT date, count(*) AS n_tickers, avg(return_1) AS ew_return
    FROM r WHERE return_1 IS NOT NULL GROUP BY 1
)
SELECT date, n_tickers, ew_return,
       product(1 + ew_return) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ew_index
FROM d
