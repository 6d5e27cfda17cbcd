-- Cumulative growth of each factor from the first factor date.
WITH f AS ({{extract_factors}})
SELECT date,
       coalesce(product(1 + mkt_rf) OVER w, 1.0) AS cum_mkt_rf,
       coalesce(product(1 + smb) OVER w, 1.0) AS cum_smb,
       coalesce(product(1 + hml) OVER w, 1.0) AS cum_hml,
       coalesce(product(1 + rmw) OVER w, 1.0) AS cum_rmw,
       coalesce(product(1 + cma) OVER w, 1.0) AS cum_cma
FROM f WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
