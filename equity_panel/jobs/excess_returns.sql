-- One-day returns less the same day's risk-free rate.
WITH r AS ({{daily_returns}}), f AS ({{risk_free_rate}})
SELECT r.ticker, r.date, r.return_1, f.rf, r.return_1 - f.rf AS excess_return
FROM r LEFT JOIN f ON r.date = f.date
