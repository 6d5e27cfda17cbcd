-- Monthly and annual factors of the newest monthly file from 2000 on, as fractions.
SELECT frequency, period_start, mkt_rf / 100 AS mkt_rf, smb / 100 AS smb, hml / 100 AS hml,
       rmw / 100 AS rmw, cma / 100 AS cma
FROM ({{period_file_rows}}) p
WHERE period_start >= DATE '2000-01-01'
