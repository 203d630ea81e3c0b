-- The infrastructure of active schools with the first grades, per year and municipality.
SELECT
    ano,
    id_municipio,
    count(*) AS n_escolas_anos_iniciais,
    count(*) FILTER (tipo_localizacao = '1') / nullif(count(tipo_localizacao), 0)
        AS pct_escolas_urbanas,
    count(*) FILTER (biblioteca = 1 OR sala_leitura = 1) / count(*)
        AS pct_biblioteca_ou_sala_leitura,
    avg(COLUMNS('^internet.*')) AS 'pct_\0',
    avg(laboratorio_informatica) AS pct_lab_informatica,
    avg(COLUMNS('^(agua|esgoto|energia|quadra|alimentacao).*')) AS 'pct_\0',
    avg(quantidade_matricula_fundamental_anos_iniciais) AS media_matriculas_ai_por_escola,
    avg(equipamento_computador) AS pct_equipamento_computador
FROM school_census
WHERE ano IN (2023, 2024)
    AND tipo_situacao_funcionamento = '1'
    AND etapa_ensino_fundamental_anos_iniciais = 1
GROUP BY ano, id_municipio
