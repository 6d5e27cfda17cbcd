-- Runs of five or more consecutive rows with the same non-null close.
WITH l AS ({{land_bars}}),
x AS (
    SELECT ticker, date, close,
           CASE WHEN close IS NULL OR lag(close) OVER w IS NULL OR close <> lag(close) OVER w
                THEN 1 ELSE 0 END AS s
    FROM l WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
y AS (SELECT *, sum(s) OVER (PARTITION BY ticker ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM x)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows, min(close) AS close
FROM y WHERE close IS NOT NULL
GROUP BY ticker, run HAVING count(*) >= 5
