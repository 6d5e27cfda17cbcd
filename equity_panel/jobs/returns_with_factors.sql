-- Daily returns left-joined to the same day's factors.
WITH r AS ({{daily_returns}}), f AS ({{extract_factors}})
SELECT r.ticker, r.date, r.open, r.high, r.low, r.close, r.adj_close, r.volume,
       r.return_1, r.return_5, r.return_10, r.return_21, r.return_42, r.return_63,
       f.mkt_rf, f.smb, f.hml, f.rmw, f.cma
FROM r LEFT JOIN f ON r.date = f.date
