-- The states, municipalities and schools that each year's test reached.
WITH measured AS (FROM $measured_pupils)
SELECT
    ano,
    count(DISTINCT sigla_uf) AS states,
    count(DISTINCT id_municipio) AS municipalities,
    count(DISTINCT id_escola) AS schools,
    (
        SELECT coalesce(string_agg(s.sigla_uf, ',' ORDER BY s.sigla_uf), '')
        FROM $state_codes AS s
        WHERE NOT EXISTS (FROM measured m WHERE m.ano = p.ano AND m.sigla_uf = s.sigla_uf)
    ) AS missing_states
FROM measured p
GROUP BY ano
