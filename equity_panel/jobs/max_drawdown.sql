-- Deepest fall of the carried-forward close from its running peak.
WITH l AS ({{land_bars}}),
f AS (
    SELECT ticker, date,
           last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
    FROM l
),
pos AS (SELECT * FROM f WHERE p > 0),
dd AS (
    SELECT *, max(p) OVER (PARTITION BY ticker ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM pos
),
trough AS (
    SELECT ticker, date AS trough_date, p / peak - 1 AS max_drawdown, peak
    FROM dd
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY p / peak - 1, date) = 1
)
SELECT t.ticker, t.max_drawdown,
       (SELECT min(date) FROM pos WHERE pos.ticker = t.ticker AND pos.p = t.peak
                                    AND pos.date <= t.trough_date) AS peak_date,
       t.trough_date
FROM trough t
