-- Monthly factor values against the sum and compounded value of the month's daily values.
WITH m AS (
    SELECT year(period_start) AS year, month(period_start) AS month, mkt_rf, smb, hml, rmw, cma, rf
    FROM ({{period_file_rows}}) p WHERE frequency = 'monthly'
),
dl AS (
    SELECT * FROM ({{factor_file_rows}}) r WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY line_no DESC) = 1
),
d AS (
    SELECT year(date) AS year, month(date) AS month,
           count(mkt_rf) AS n_mkt_rf, sum(mkt_rf) AS s_mkt_rf, (product(1 + mkt_rf / 100) - 1) * 100 AS p_mkt_rf,
           count(smb) AS n_smb, sum(smb) AS s_smb, (product(1 + smb / 100) - 1) * 100 AS p_smb,
           count(hml) AS n_hml, sum(hml) AS s_hml, (product(1 + hml / 100) - 1) * 100 AS p_hml,
           count(rmw) AS n_rmw, sum(rmw) AS s_rmw, (product(1 + rmw / 100) - 1) * 100 AS p_rmw,
           count(cma) AS n_cma, sum(cma) AS s_cma, (product(1 + cma / 100) - 1) * 100 AS p_cma,
           count(rf) AS n_rf, sum(rf) AS s_rf, (product(1 + rf / 100) - 1) * 100 AS p_rf
    FROM dl GROUP BY 1, 2
)
SELECT m.year, m.month, 'mkt_rf' AS factor, m.mkt_rf AS monthly_value, d.n_mkt_rf AS n_days,
       d.s_mkt_rf AS daily_sum, d.p_mkt_rf AS daily_compound
FROM m JOIN d ON m.year = d.year AND m.month = d.month
UNION ALL
SELECT m.year, m.month, 'smb' AS factor, m.smb AS monthly_value, d.n_smb AS n_days,
       d.s_smb AS daily_sum, d.p_smb AS daily_compound
FROM m JOIN d ON m.year = d.year AND m.month = d.month
UNION ALL
SELECT m.year, m.month, 'hml' AS factor, m.hml AS monthly_value, d.n_hml AS n_days,
       d.s_hml AS daily_sum, d.p_hml AS daily_compound
FROM m JOIN d ON m.year = d.year AND m.month = d.month
UNION ALL
SELECT m.year, m.month, 'rmw' AS factor, m.rmw AS monthly_value, d.n_rmw AS n_days,
       d.s_rmw AS daily_sum, d.p_rmw AS daily_compound
FROM m JOIN d ON m.year = d.year AND m.month = d.month
UNION ALL
SELECT m.year, m.month, 'cma' AS factor, m.cma AS monthly_value, d.n_cma AS n_days,
       d.s_cma AS daily_sum, d.p_cma AS daily_compound
FROM m JOIN d ON m.year = d.year AND m.month = d.month
UNION ALL
SELECT m.year, m.month, 'rf' AS factor, m.rf AS monthly_value, d.n_rf AS n_days,
       d.s_rf AS daily_sum, d.p_rf AS daily_compound
FROM m JOIN d ON m.year = d.year AND m.month = d.month
