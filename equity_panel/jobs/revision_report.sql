-- Keys delivered in several distinct versions, with the first and last close.
WITH d AS (SELECT DISTINCT * FROM bars),
k AS (
    SELECT ticker, date, count(*) AS n_versions, min(loaded_at) AS first_loaded_at,
           max(loaded_at) AS last_loaded_at
    FROM d GROUP BY 1, 2 HAVING count(*) >= 2
),
c AS (SELECT ticker, date, loaded_at, CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM d),
fc AS (SELECT ticker, date, close FROM c
       QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at ASC, close ASC NULLS FIRST) = 1),
lc AS (SELECT ticker, date, close FROM c
       QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, close DESC NULLS LAST) = 1)
SELECT k.ticker, k.date, n_versions, first_loaded_at, last_loaded_at,
       fc.close AS first_close, lc.close AS last_close,
       fc.close IS DISTINCT FROM lc.close AS close_changed
FROM k JOIN fc ON k.ticker = fc.ticker AND k.date = fc.date
       JOIN lc ON k.ticker = lc.ticker AND k.date = lc.date
