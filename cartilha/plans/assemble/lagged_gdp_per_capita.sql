-- Each measured pupil with the year's population and the previous year's output per head.
WITH people AS (SELECT DISTINCT * FROM population WHERE ano BETWEEN 2022 AND 2024),
per_head AS (
    SELECT DISTINCT
        ano + 1 AS ano, id_municipio, pib / nullif(populacao, 0) AS pib_per_capita_ano_anterior
    FROM gdp JOIN people USING (ano, id_municipio)
    WHERE gdp.ano IN (2022, 2023)
)
SELECT id_aluno, ano, id_municipio, populacao, pib_per_capita_ano_anterior
FROM $measured_pupils
LEFT JOIN people USING (ano, id_municipio)
LEFT JOIN per_head USING (ano, id_municipio)
