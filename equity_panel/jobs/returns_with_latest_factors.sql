-- Returns with the latest factor row on or before each date.
WITH r AS ({{daily_returns}}), f AS ({{extract_factors}})
SELECT r.ticker, r.date, r.return_1, f.date AS factor_date, f.mkt_rf, f.smb, f.hml, f.rmw, f.cma
FROM r ASOF LEFT JOIN f ON r.date >= f.date
