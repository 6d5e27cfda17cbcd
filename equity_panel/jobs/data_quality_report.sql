-- Repeats, re-deliveries, missing closes, invalid and late rows per month of bar dates.
WITH base AS (
    SELECT year(date) AS year, month(date) AS month, count(*) AS n_rows,
           count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS n_null_close,
           count(*) FILTER (WHERE (ticker = '' OR ticker <> upper(trim(ticker))
            OR isodow(date) IN (6, 7)
            OR coalesce(open < 0 OR high < 0 OR low < 0 OR close < 0 OR adj_close < 0, false)
            OR coalesce(volume < 0, false)
            OR coalesce(high < low, false))) AS n_invalid,
           count(*) FILTER (WHERE (epoch_us(loaded_at) - (date - DATE '1970-01-01')::BIGINT * 86400000000) > 3 * 86400000000) AS n_late
    FROM bars GROUP BY 1, 2
),
d AS (SELECT DISTINCT * FROM bars),
k AS (SELECT ticker, date, count(*) AS nv FROM d GROUP BY 1, 2),
kk AS (
    SELECT year(date) AS year, month(date) AS month, sum(nv) AS n_distinct,
           count(*) FILTER (WHERE nv > 1) AS n_redelivered_keys
    FROM k GROUP BY 1, 2
)
SELECT base.year, base.month, n_rows, n_rows - n_distinct AS n_repeats, n_redelivered_keys,
       n_null_close, n_invalid, n_late
FROM base JOIN kk ON base.year = kk.year AND base.month = kk.month
