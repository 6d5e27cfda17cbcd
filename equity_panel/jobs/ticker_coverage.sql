-- History span, rows, missing closes and missing trading days per ticker.
WITH l AS ({{land_bars}}),
cal AS (SELECT DISTINCT date FROM l),
s AS (SELECT ticker, min(date) AS f, max(date) AS t, count(*) AS n,
             count(*) FILTER (WHERE close IS NULL) AS nn FROM l GROUP BY 1)
SELECT ticker, f AS first_date, t AS last_date, n AS n_rows, nn AS n_null_close,
       (SELECT count(*) FROM cal WHERE cal.date BETWEEN s.f AND s.t) - n AS n_missing_days
FROM s
