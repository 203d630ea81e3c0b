-- Municipal risk once all scores have arrived.
SELECT id_municipio, alunos, alunos >= 100 AS supported, taxa_real_2024, risco_previsto
FROM $municipal_risk
