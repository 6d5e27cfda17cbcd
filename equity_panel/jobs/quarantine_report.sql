-- Rows and tickers of the landed bars breaking each validation rule.
WITH f AS (
    SELECT ticker,
           ticker = '' OR ticker <> upper(trim(ticker)) AS bad_ticker,
           isodow(date) IN (6, 7) AS weekend,
           coalesce(open < 0 OR high < 0 OR low < 0 OR close < 0 OR adj_close < 0, false) AS negative_price,
           coalesce(volume < 0, false) AS negative_volume,
           coalesce(high < low, false) AS high_below_low
    FROM bars
),
u AS (
    SELECT 'bad_ticker' AS reason, ticker FROM f WHERE bad_ticker
    UNION ALL SELECT 'weekend', ticker FROM f WHERE weekend
    UNION ALL SELECT 'negative_price', ticker FROM f WHERE negative_price
    UNION ALL SELECT 'negative_volume', ticker FROM f WHERE negative_volume
    UNION ALL SELECT 'high_below_low', ticker FROM f WHERE high_below_low
)
SELECT r.reason, count(u.ticker) AS n_rows, count(DISTINCT u.ticker) AS n_tickers
FROM (VALUES ('bad_ticker'), ('weekend'), ('negative_price'), ('negative_volume'), ('high_below_low')) r(reason)
LEFT JOIN u ON r.reason = u.reason
GROUP BY 1
