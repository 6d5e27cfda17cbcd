-- Dates with any clean price row.
SELECT date, count(*) AS n_tickers, count(close) AS n_with_close FROM ({{land_bars}}) l GROUP BY 1
