-- Data lines of the newest daily factor file, split into fields, in percent.
WITH chosen AS (
    SELECT file_id FROM factor_lines
    WHERE file_name LIKE '%daily%'
    GROUP BY file_id, fetched_at
    ORDER BY fetched_at DESC, file_id DESC
    LIMIT 1
),
split AS (
    SELECT line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS parts
    FROM factor_lines
    WHERE file_id = (SELECT file_id FROM chosen) AND regexp_matches(line, '^[0-9]{8},')
)
SELECT try_strptime(parts[1], '%Y%m%d')::DATE AS date, line_no,
       TRY_CAST(nullif(trim(parts[2]), '') AS DOUBLE) AS mkt_rf,
       TRY_CAST(nullif(trim(parts[3]), '') AS DOUBLE) AS smb,
       TRY_CAST(nullif(trim(parts[4]), '') AS DOUBLE) AS hml,
       TRY_CAST(nullif(trim(parts[5]), '') AS DOUBLE) AS rmw,
       TRY_CAST(nullif(trim(parts[6]), '') AS DOUBLE) AS cma,
       TRY_CAST(nullif(trim(parts[7]), '') AS DOUBLE) AS rf
FROM split
