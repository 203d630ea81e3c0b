-- The weighted literacy rate and the context of each municipality and year.
WITH rates AS (
    SELECT
        ano,
        id_municipio,
        sum(peso_aluno * alfabetizado::INT) / nullif(sum(peso_aluno), 0) AS taxa_alfabetizacao,
        count(*) AS n_alunos
    FROM $measured_pupils
    GROUP BY ano, id_municipio
)
FROM rates JOIN $municipal_context USING (ano, id_municipio)
