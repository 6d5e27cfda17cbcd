-- Five largest gainers and losers per day.
WITH r AS (SELECT date, ticker, return_1 FROM ({{daily_returns}}) x WHERE return_1 IS NOT NULL),
u AS (SELECT date, 'up' AS direction,
             row_number() OVER (PARTITION BY date ORDER BY return_1 DESC, ticker) AS rank, ticker, return_1 FROM r),
d AS (SELECT date, 'down' AS direction,
             row_number() OVER (PARTITION BY date ORDER BY return_1, ticker) AS rank, ticker, return_1 FROM r)
SELECT * FROM u WHERE rank <= 5
UNION ALL
SELECT * FROM d WHERE rank <= 5
