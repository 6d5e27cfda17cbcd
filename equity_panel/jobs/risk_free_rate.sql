-- Daily risk-free rate of the newest daily factor file, as a fraction.
SELECT date, rf / 100 AS rf
FROM ({{factor_file_rows}}) r
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY line_no DESC) = 1
