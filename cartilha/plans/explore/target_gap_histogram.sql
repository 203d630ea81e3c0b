-- Municipalities by their published distance to the 2030 target, in 60 equal bins.
WITH gaps AS (
    SELECT gap_para_meta_2030 AS x
    FROM target_results
    WHERE nivel = 'municipio' AND ano = 2024 AND x IS NOT NULL
),
span AS (
    SELECT
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM gaps
    HAVING count(*) > 0
)
SELECT
    bin::INT AS bin,
    lo + bin * (hi - lo) / 60 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 60 AS upper_edge,
    (SELECT count(*) FROM gaps WHERE least(floor(60 * (x - lo) / (hi - lo)), 59) = bin) AS row_count
FROM (SELECT *, unnest(range(60)) AS bin FROM span)
