-- Beta of each ticker's one-day returns to the equal-weighted mean, per year.
WITH r AS ({{daily_returns}}),
e AS (SELECT date, avg(return_1) AS ew FROM r WHERE return_1 IS NOT NULL GROUP BY 1),
j AS (
    SELECT r.ticker, year(r.date) AS year, r.return_1, e.ew
    FROM r JOIN e ON r.date = e.date
    WHERE r.return_1 IS NOT NULL
)
SELECT ticker, year, count(*) AS n_obs,
       CASE WHEN var_samp(ew) <> 0 THEN covar_samp(return_1, ew) / var_samp(ew) END AS beta
FROM j GROUP BY 1, 2 HAVING count(*) >= 20
