-- All daily factor vintages merged: each date from the newest file having it.
WITH files AS (SELECT DISTINCT file_id, fetched_at FROM factor_lines WHERE file_name LIKE '%daily%'),
s AS (
    SELECT l.file_id, f.fetched_at, l.line_no, string_split(regexp_replace(l.line, '\r$', ''), ',') AS parts
    FROM factor_lines l JOIN files f ON l.file_id = f.file_id
    WHERE regexp_matches(l.line, '^[0-9]{8},')
),
p AS (
    SELECT try_strptime(parts[1], '%Y%m%d')::DATE AS date, file_id, fetched_at, line_no,
           TRY_CAST(nullif(trim(parts[2]), '') AS DOUBLE) AS mkt_rf,
           TRY_CAST(nullif(trim(parts[3]), '') AS DOUBLE) AS smb,
           TRY_CAST(nullif(trim(parts[4]), '') AS DOUBLE) AS hml,
           TRY_CAST(nullif(trim(parts[5]), '') AS DOUBLE) AS rmw,
           TRY_CAST(nullif(trim(parts[6]), '') AS DOUBLE) AS cma
    FROM s
)
SELECT date, mkt_rf / 100 AS mkt_rf, smb / 100 AS smb, hml / 100 AS hml, rmw / 100 AS rmw,
       cma / 100 AS cma, file_id
FROM p
WHERE date >= DATE '2000-01-01'
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
