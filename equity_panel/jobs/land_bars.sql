-- Clean daily prices: valid bars only, NaN prices as NULL, rows with no value
-- dropped, and per ticker and date the delivery with the latest loaded_at.
SELECT ticker, date, open, high, low, close, adj_close, volume, exchange, currency
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY ticker, date
               ORDER BY loaded_at DESC, open DESC, high DESC, low DESC, close DESC,
                        adj_close DESC, volume DESC, exchange DESC, currency DESC
           ) AS rn
    FROM (
        SELECT ticker, date,
               CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
               CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
               CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
               CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
               CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
               volume, exchange, currency, loaded_at
        FROM bars
    ) c
    WHERE NOT (
            ticker = '' OR ticker <> upper(trim(ticker))
            OR isodow(date) IN (6, 7)
            OR coalesce(open < 0 OR high < 0 OR low < 0 OR close < 0 OR adj_close < 0, false)
            OR coalesce(volume < 0, false)
            OR coalesce(high < low, false))
      AND (open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL
           OR adj_close IS NOT NULL OR volume IS NOT NULL)
) r
WHERE rn = 1
