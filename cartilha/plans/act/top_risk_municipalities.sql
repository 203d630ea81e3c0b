-- The head of the risk ranking, ready for print.
SELECT
    position::INT AS position,
    id_municipio,
    nome || ' (' || sigla_uf || ')' AS label,
    alunos,
    round_even(risco_previsto * 1000, 0) / 1000 AS risco_previsto,
    round_even(round(taxa_real_2024 * 1000, 9), 0) / 1000 AS taxa_real_2024
FROM $municipal_risk_ranking
WHERE position <= 20
