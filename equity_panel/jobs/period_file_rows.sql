-- Data lines of the newest monthly factor file, by frequency and period start, in percent.
WITH chosen AS (
    SELECT file_id FROM factor_lines WHERE file_name LIKE '%monthly%'
    GROUP BY file_id, fetched_at ORDER BY fetched_at DESC, file_id DESC LIMIT 1
),
s AS (
    SELECT line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS parts
    FROM factor_lines WHERE file_id = (SELECT file_id FROM chosen)
),
p AS (
    SELECT CASE WHEN regexp_matches(line, '^[0-9]{6},') THEN 'monthly' ELSE 'annual' END AS frequency,
           CASE WHEN regexp_matches(line, '^[0-9]{6},') THEN try_strptime(parts[1], '%Y%m')::DATE
                ELSE try_strptime(parts[1], '%Y')::DATE END AS period_start,
           line_no,
           TRY_CAST(nullif(trim(parts[2]), '') AS DOUBLE) AS mkt_rf,
           TRY_CAST(nullif(trim(parts[3]), '') AS DOUBLE) AS smb,
           TRY_CAST(nullif(trim(parts[4]), '') AS DOUBLE) AS hml,
           TRY_CAST(nullif(trim(parts[5]), '') AS DOUBLE) AS rmw,
           TRY_CAST(nullif(trim(parts[6]), '') AS DOUBLE) AS cma,
           TRY_CAST(nullif(trim(parts[7]), '') AS DOUBLE) AS rf
    FROM s WHERE regexp_matches(line, '^[0-9]{6},') OR regexp_matches(line, '^[0-9]{4},')
)
SELECT * FROM p WHERE period_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY frequency, period_start ORDER BY line_no DESC) = 1
