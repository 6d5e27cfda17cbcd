-- Calendar days inside each ticker's span without a row.
WITH l AS ({{land_bars}}),
cal AS (SELECT DISTINCT date FROM l),
s AS (SELECT ticker, min(date) AS f, max(date) AS t FROM l GROUP BY 1)
SELECT s.ticker, cal.date
FROM s JOIN cal ON cal.date BETWEEN s.f AND s.t
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.ticker = s.ticker AND l.date = cal.date)
