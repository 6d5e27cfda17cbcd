-- Breadth and traded value per exchange and day.
WITH r AS ({{daily_returns}}), l AS ({{land_bars}}),
j AS (SELECT l.exchange, r.* FROM r JOIN l ON r.ticker = l.ticker AND r.date = l.date)
SELECT exchange, date, count(*) AS n_tickers,
       count(*) FILTER (WHERE return_1 > 0) AS advancers,
       count(*) FILTER (WHERE return_1 < 0) AS decliners,
       count(*) FILTER (WHERE return_1 = 0) AS unchanged,
       coalesce(sum(close * volume), 0.0) AS dollar_volume
FROM j GROUP BY 1, 2
