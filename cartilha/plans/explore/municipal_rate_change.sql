-- Each municipality's weighted literacy rate in both years, and its change in points.
SELECT
    id_municipio,
    coalesce(max(n_alunos) FILTER (ano = 2023), 0) AS alunos_2023,
    coalesce(max(n_alunos) FILTER (ano = 2024), 0) AS alunos_2024,
    max(taxa_alfabetizacao) FILTER (ano = 2023) AS taxa_2023,
    max(taxa_alfabetizacao) FILTER (ano = 2024) AS taxa_2024,
    round(100 * (taxa_2024 - taxa_2023), 6) AS change_points
FROM $municipal_year_summary
WHERE ano IN (2023, 2024)
GROUP BY id_municipio
