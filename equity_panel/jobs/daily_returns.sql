-- Six-lag geometric mean daily returns on the close carried forward per ticker.
WITH landed AS ({{land_bars}}),
filled AS (
    SELECT *,
           last_value(close IGNORE NULLS) OVER (
               PARTITION BY ticker ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
    FROM landed
),
lagged AS (
    SELECT *,
           lag(p, 1) OVER w AS b1, lag(p, 5) OVER w AS b5, lag(p, 10) OVER w AS b10,
           lag(p, 21) OVER w AS b21, lag(p, 42) OVER w AS b42, lag(p, 63) OVER w AS b63
    FROM filled
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, open, high, low, close, adj_close, volume,
       CASE WHEN b1 <> 0 THEN p / b1 - 1 END AS return_1,
       CASE WHEN b5 <> 0 AND p / b5 >= 0 THEN pow(p / b5, 1.0::DOUBLE / 5) - 1 END AS return_5,
       CASE WHEN b10 <> 0 AND p / b10 >= 0 THEN pow(p / b10, 1.0::DOUBLE / 10) - 1 END AS return_10,
       CASE WHEN b21 <> 0 AND p / b21 >= 0 THEN pow(p / b21, 1.0::DOUBLE / 21) - 1 END AS return_21,
       CASE WHEN b42 <> 0 AND p / b42 >= 0 THEN pow(p / b42, 1.0::DOUBLE / 42) - 1 END AS return_42,
       CASE WHEN b63 <> 0 AND p / b63 >= 0 THEN pow(p / b63, 1.0::DOUBLE / 63) - 1 END AS return_63
FROM lagged
