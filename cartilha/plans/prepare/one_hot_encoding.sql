-- The indicator column that each categorical feature of a pupil sets.
WITH measured AS (FROM $measured_pupils WHERE ano IN (2023, 2024)),
seen AS (
    SELECT DISTINCT unnest([1, 2, 3]) AS feature, unnest([rede, regiao, sigla_uf]) AS category
    FROM measured
    WHERE ano = 2023
),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY feature, category NULLS LAST) - 1)::INT AS place
    FROM seen
)
SELECT
    id_aluno,
    ano,
    a.place AS rede_index,
    b.place AS regiao_index,
    c.place AS sigla_uf_index,
    (SELECT count(*)::INT FROM indicators) AS width
FROM measured
LEFT JOIN indicators a ON a.feature = 1 AND a.category IS NOT DISTINCT FROM rede
LEFT JOIN indicators b ON b.feature = 2 AND b.category IS NOT DISTINCT FROM regiao
LEFT JOIN indicators c ON c.feature = 3 AND c.category IS NOT DISTINCT FROM sigla_uf
