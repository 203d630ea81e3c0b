-- The weighted literacy rate overall and by year, public network, region and state.
WITH members AS (
    SELECT
        peso_aluno, alfabetizado, 'all' AS "all", ano::VARCHAR AS ano, regiao, sigla_uf,
        CASE WHEN rede IN ('Municipal', 'Estadual') THEN rede END AS rede
    FROM $measured_pupils
)
SELECT
    dimension,
    member,
    count(*) AS alunos,
    coalesce(sum(peso_aluno), 0) AS weight_sum,
    sum(peso_aluno * alfabetizado::INT) / nullif(weight_sum, 0) AS weighted_rate
FROM members UNPIVOT (member FOR dimension IN ("all", ano, rede, regiao, sigla_uf))
GROUP BY dimension, member
