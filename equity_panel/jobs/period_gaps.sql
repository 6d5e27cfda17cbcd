-- Every (year seen, month seen) pair of the returns with its row count.
WITH r AS ({{daily_returns}}),
c AS (SELECT year(date) AS y, month(date) AS m, count(*) AS n FROM r GROUP BY 1, 2),
ys AS (SELECT DISTINCT y FROM c), ms AS (SELECT DISTINCT m FROM c)
SELECT ys.y AS year, ms.m AS month, coalesce(c.n, 0) AS n_rows
FROM ys CROSS JOIN ms LEFT JOIN c ON c.y = ys.y AND c.m = ms.m
