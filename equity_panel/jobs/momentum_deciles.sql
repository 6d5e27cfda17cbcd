-- Momentum deciles on months H-12..H-2 and their mean return in the holding month H.
WITH r AS ({{daily_returns}}),
m AS (
    SELECT ticker, year(date) * 12 + month(date) - 1 AS mi, product(1 + return_1) - 1 AS mr
    FROM r WHERE return_1 IS NOT NULL GROUP BY 1, 2
),
fed AS (SELECT m.ticker, m.mi + t.k AS h, m.mr FROM m, range(2, 13) t(k)),
mom AS (SELECT ticker, h, product(1 + mr) - 1 AS momentum FROM fed GROUP BY 1, 2 HAVING count(*) = 11),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY h ORDER BY momentum, ticker) AS i,
           count(*) OVER (PARTITION BY h) AS n
    FROM mom
),
dec AS (SELECT ticker, h, CAST(floor(10 * (i - 1) / n) AS INTEGER) + 1 AS decile FROM ranked)
SELECT CAST(dec.h // 12 AS INTEGER) AS year, CAST(dec.h % 12 + 1 AS INTEGER) AS month, decile,
       count(*) AS n_tickers, avg(m.mr) AS portfolio_return
FROM dec JOIN m ON m.ticker = dec.ticker AND m.mi = dec.h
GROUP BY 1, 2, 3
