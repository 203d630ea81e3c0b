-- The pupils who sat the test, with their region and state.
SELECT
    id_aluno, ano, id_municipio, id_escola, peso_aluno, alfabetizado, rede,
    ['Norte', 'Nordeste', 'Sudeste', 'Sul', 'Centro-Oeste'][id_municipio[1]::INT] AS regiao,
    sigla_uf, recebido_em
FROM pupils
LEFT JOIN $state_codes AS states ON states.code = codigo_uf
WHERE presenca = 'Presente'
