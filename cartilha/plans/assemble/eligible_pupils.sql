-- Measured pupils with the number of measured pupils of their school and year.
SELECT
    * EXCLUDE (regiao, sigla_uf, recebido_em),
    nullif(count(id_escola) OVER (PARTITION BY ano, id_escola), 0) AS alunos_avaliados_escola,
    regiao,
    sigla_uf
FROM $measured_pupils
