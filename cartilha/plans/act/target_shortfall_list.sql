-- The municipalities below their 2025 target, worst first.
WITH path AS (FROM $target_trajectory_gaps),
final AS (SELECT id_municipio, meta AS meta_2030 FROM path WHERE target_year = 2030)
SELECT
    row_number() OVER (ORDER BY round(gap, 6), id_municipio) AS position,
    id_municipio, alunos, taxa_prevista, taxa_real_2024, meta AS meta_2025, meta_2030,
    nome, sigla_uf, gap AS gap_previsto_meta_2025
FROM path
JOIN final USING (id_municipio)
JOIN $municipal_risk USING (id_municipio)
LEFT JOIN municipalities USING (id_municipio)
WHERE target_year = 2025 AND below_target
