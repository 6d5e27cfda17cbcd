-- Daily factors of the newest daily file from 2000 on, without RF, as fractions.
SELECT date, mkt_rf / 100 AS mkt_rf, smb / 100 AS smb, hml / 100 AS hml,
       rmw / 100 AS rmw, cma / 100 AS cma
FROM ({{factor_file_rows}}) r
WHERE date >= DATE '2000-01-01'
QUALIFY row_number() OVER (PARTITION BY date ORDER BY line_no DESC) = 1
