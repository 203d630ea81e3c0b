-- The mean municipal literacy rate in each quintile of the development index.
WITH units AS (FROM $municipal_year_summary WHERE idhm IS NOT NULL),
sorted AS (SELECT list(idhm ORDER BY idhm) AS v, count(*) - 1 AS top FROM units),
edges AS (
    SELECT
        j,
        v[top * j // 5 + 1]
            + (v[(top * j + 4) // 5 + 1] - v[top * j // 5 + 1]) * (top * j % 5) / 5 AS edge
    FROM (SELECT *, unnest(range(6)) AS j FROM sorted)
),
banded AS (
    SELECT *, 1 + (SELECT count(*) FROM edges WHERE j BETWEEN 1 AND 4 AND edge < idhm) AS band
    FROM units
)
SELECT
    band::INT AS quintile,
    (SELECT edge FROM edges WHERE j = band - 1) AS lower_edge,
    (SELECT edge FROM edges WHERE j = band) AS upper_edge,
    count(*) AS units,
    avg(taxa_alfabetizacao) AS mean_rate
FROM banded
GROUP BY band
