-- Volume-weighted average close and total volume per ticker and month.
WITH l AS ({{land_bars}}),
a AS (
    SELECT ticker, year(date) AS year, month(date) AS month, sum(volume) AS total_volume,
           sum(close * volume) AS cv
    FROM l WHERE close IS NOT NULL AND volume IS NOT NULL GROUP BY 1, 2, 3
)
SELECT ticker, year, month, total_volume, CASE WHEN total_volume <> 0 THEN cv / total_volume END AS vwap FROM a
