-- Municipalities below their 2025 target, by state and in total.
SELECT
    if(grouping(m.sigla_uf) = 1, 'total', 'state') AS level,
    coalesce(m.sigla_uf, 'all') AS sigla_uf,
    count(*) AS eligible,
    count(*) FILTER (gap < 0) AS below_target,
    count(*) FILTER (gap < 0) / nullif(count(*), 0) AS below_share
FROM $target_trajectory_gaps LEFT JOIN municipalities m USING (id_municipio)
WHERE target_year = 2025
GROUP BY ROLLUP (m.sigla_uf)
HAVING grouping(m.sigla_uf) = 1 OR m.sigla_uf IS NOT NULL
