-- Every delivered score twice: with weight 1, and with its sampling weight.
SELECT
    id_municipio,
    alfabetizado::INT AS y,
    prob_alfabetizado AS p,
    unnest(['plain', 'weighted']) AS weighting,
    unnest([1, coalesce(peso_aluno, 0)]) AS w
FROM scored_pupils
