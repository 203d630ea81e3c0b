-- How many source rows a plain join would find for each pupil.
WITH matches AS (
    SELECT
        (SELECT count(*) FROM population c WHERE c.id_municipio = p.id_municipio AND c.ano = p.ano)
            AS population,
        (SELECT count(*) FROM population c
            WHERE c.id_municipio = p.id_municipio AND c.ano = p.ano - 1) AS prior_population,
        (SELECT count(*) FROM gdp c WHERE c.id_municipio = p.id_municipio AND c.ano = p.ano - 1)
            AS gdp,
        (SELECT count(*) FROM development_atlas c
            WHERE c.id_municipio = p.id_municipio AND c.ano = 2010) AS development_atlas,
        (SELECT count(*) FROM education_index c
            WHERE c.id_municipio = p.id_municipio AND c.ano = p.edition
                AND (ensino, anos_escolares, rede) = ('fundamental', 'iniciais (1-5)', 'publica'))
            AS education_index
    FROM $prior_edition_attach AS p
    WHERE ano IN (2023, 2024)
)
SELECT
    lookup,
    count(*) FILTER (m = 0) AS unmatched_rows,
    count(*) FILTER (m = 1) AS single_rows,
    count(*) FILTER (m > 1) AS repeated_rows,
    coalesce(sum(m - 1) FILTER (m > 1), 0)::BIGINT AS extra_rows
-- The row of nulls keeps all five lookups when there are no pupils.
FROM (FROM matches UNION ALL BY NAME SELECT NULL AS gdp)
UNPIVOT INCLUDE NULLS (m FOR lookup IN (COLUMNS(*)))
GROUP BY lookup
