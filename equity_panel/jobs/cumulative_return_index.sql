-- Growth of one unit per ticker and day.
WITH r AS ({{daily_returns}})
SELECT ticker, date,
       coalesce(product(1 + return_1) OVER (PARTITION BY ticker ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0) AS wealth
FROM r
