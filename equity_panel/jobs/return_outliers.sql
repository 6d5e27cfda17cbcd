-- Rows whose one-day return exceeds 25% in size.
SELECT ticker, date, close, return_1, CASE WHEN return_1 > 0 THEN 'jump' ELSE 'drop' END AS kind
FROM ({{daily_returns}}) r
WHERE return_1 IS NOT NULL AND abs(return_1) > 0.25
