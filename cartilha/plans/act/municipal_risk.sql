-- Each municipality's weighted risk, with the table's median in place of missing weights.
WITH filled AS (
    SELECT *, coalesce(peso_aluno, (SELECT median(peso_aluno) FROM scored_pupils), 0) AS weight
    FROM scored_pupils
)
SELECT
    id_municipio,
    count(*) AS alunos,
    sum((1 - prob_alfabetizado) * weight) AS soma_rw,
    coalesce(sum(peso_aluno), 0) AS soma_w,
    avg(alfabetizado::INT) AS taxa_real_2024,
    soma_rw / nullif(soma_w, 0) AS risco_previsto,
    soma_rw / nullif(sum(weight), 0) AS risco_corrigido
FROM filled
GROUP BY id_municipio
