-- Per year, correlation of each pair of daily factors.
WITH f AS ({{extract_factors}})
SELECT year(date) AS year, 'mkt_rf' AS factor_a, 'smb' AS factor_b,
       count(*) FILTER (WHERE mkt_rf IS NOT NULL AND smb IS NOT NULL) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE mkt_rf IS NOT NULL AND smb IS NOT NULL) >= 2
                 AND NOT isnan(corr(mkt_rf, smb)) THEN corr(mkt_rf, smb) END AS corr
FROM f GROUP BY 1
UNION ALL
SELECT year(date) AS year, 'mkt_rf' AS factor_a, 'hml' AS factor_b,
       count(*) FILTER (WHERE mkt_rf IS NOT NULL AND hml IS NOT NULL) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE mkt_rf IS NOT NULL AND hml IS NOT NULL) >= 2
                 AND NOT isnan(corr(mkt_rf, hml)) THEN corr(mkt_rf, hml) END AS corr
FROM f GROUP BY 1
UNION ALL
SELECT year(date) AS year, 'mkt_rf' AS factor_a, 'rmw' AS factor_b,
       count(*) FILTER (WHERE mkt_rf IS NOT NULL AND rmw IS NOT NULL) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE mkt_rf IS NOT NULL AND rmw IS NOT NULL) >= 2
                 AND NOT isnan(corr(mkt_rf, rmw)) THEN corr(mkt_rf, rmw) END AS corr
FROM f GROUP BY 1
UNION ALL
SELECT year(date) AS year, 'mkt_rf' AS factor_a, 'cma' AS factor_b,
       count(*) FILTER (WHERE mkt_rf IS NOT NULL AND cma IS NOT NULL) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE mkt_rf IS NOT NULL AND cma IS NOT NULL) >= 2
                 AND NOT isnan(corr(mkt_rf, cma)) THEN corr(mkt_rf, cma) END AS corr
FROM f GROUP BY 1
UNION ALL
SELECT year(date) AS year, 'smb' AS factor_a, 'hml' AS factor_b,
       count(*) FILTER (WHERE smb IS NOT NULL AND hml IS NOT NULL) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE smb IS NOT NULL AND hml IS NOT NULL) >= 2
                 AND NOT isnan(corr(smb, hml)) THEN corr(smb, hml) END AS corr
FROM f GROUP BY 1
UNION ALL
SELECT year(date) AS year, 'smb' AS factor_a, 'rmw' AS factor_b,
       count(*) FILTER (WHERE smb IS NOT NULL AND rmw IS NOT NULL) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE smb IS NOT NULL AND rmw IS NOT NULL) >= 2
                 AND NOT isnan(corr(smb, rmw)) THEN corr(smb, rmw) END AS corr
FROM f GROUP BY 1
UNION ALL
SELECT year(date) AS year, 'smb' AS factor_a, 'cma' AS factor_b,
       count(*) FILTER (WHERE smb IS NOT NULL AND cma IS NOT NULL) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE smb IS NOT NULL AND cma IS NOT NULL) >= 2
                 AND NOT isnan(corr(smb, cma)) THEN corr(smb, cma) END AS corr
FROM f GROUP BY 1
UNION ALL
SELECT year(date) AS year, 'hml' AS factor_a, 'rmw' AS factor_b,
       count(*) FILTER (WHERE hml IS NOT NULL AND rmw IS NOT NULL) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE hml IS NOT NULL AND rmw IS NOT NULL) >= 2
                 AND NOT isnan(corr(hml, rmw)) THEN corr(hml, rmw) END AS corr
FROM f GROUP BY 1
UNION ALL
SELECT year(date) AS year, 'hml' AS factor_a, 'cma' AS factor_b,
       count(*) FILTER (WHERE hml IS NOT NULL AND cma IS NOT NULL) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE hml IS NOT NULL AND cma IS NOT NULL) >= 2
                 AND NOT isnan(corr(hml, cma)) THEN corr(hml, cma) END AS corr
FROM f GROUP BY 1
UNION ALL
SELECT year(date) AS year, 'rmw' AS factor_a, 'cma' AS factor_b,
       count(*) FILTER (WHERE rmw IS NOT NULL AND cma IS NOT NULL) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE rmw IS NOT NULL AND cma IS NOT NULL) >= 2
                 AND NOT isnan(corr(rmw, cma)) THEN corr(rmw, cma) END AS corr
FROM f GROUP BY 1
