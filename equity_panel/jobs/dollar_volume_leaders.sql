-- Twenty tickers with the greatest traded value per month.
WITH l AS ({{land_bars}}),
p AS (
    SELECT ticker, year(date) AS year, month(date) AS month, sum(close * volume) AS dollar_volume
    FROM l WHERE close IS NOT NULL AND volume IS NOT NULL GROUP BY 1, 2, 3
),
k AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY dollar_volume DESC, ticker) AS rank FROM p)
SELECT year, month, rank, ticker, dollar_volume FROM k WHERE rank <= 20
