-- Well-supported municipalities by descending risk.
SELECT
    row_number() OVER (ORDER BY round(risco_previsto, 9) DESC NULLS LAST, id_municipio) AS position,
    * EXCLUDE (risco_corrigido)
FROM $municipal_risk LEFT JOIN municipalities USING (id_municipio)
WHERE alunos >= 100
