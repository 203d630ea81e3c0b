-- Turnout and weighted literacy rate once all records have arrived.
SELECT
    ano,
    id_municipio,
    count(*) AS received_rows,
    count(*) FILTER (presenca = 'Presente') AS n_alunos,
    n_alunos / received_rows AS turnout,
    sum(peso_aluno * alfabetizado::INT) FILTER (presenca = 'Presente')
        / nullif(sum(peso_aluno) FILTER (presenca = 'Presente'), 0) AS taxa_alfabetizacao,
    max(recebido_em) AS last_received
FROM pupils
GROUP BY ano, id_municipio
