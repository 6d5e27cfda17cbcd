-- Steps in the adjusted-to-raw close ratio.
WITH l AS ({{land_bars}}),
u AS (SELECT ticker, date, adj_close / close AS ratio FROM l WHERE close > 0 AND adj_close IS NOT NULL),
p AS (SELECT *, lag(ratio) OVER (PARTITION BY ticker ORDER BY date) AS prev_ratio FROM u)
SELECT ticker, date, prev_ratio, ratio, CASE WHEN ratio <> 0 THEN prev_ratio / ratio END AS step
FROM p
WHERE prev_ratio IS NOT NULL AND prev_ratio <> 0 AND abs(ratio / prev_ratio - 1) > 0.001
