-- Each measured pupil with the education index of the last edition before the test.
WITH dated AS (
    SELECT
        id_aluno, ano, id_municipio,
        (CASE WHEN ano > 2023 THEN 2023 WHEN ano > 2021 THEN 2021 END)::BIGINT AS edition
    FROM $measured_pupils
),
editions AS (
    SELECT DISTINCT
        ano AS edition,
        id_municipio,
        if(isnan(ideb), NULL, ideb) AS ideb_ai_publica_anterior,
        if(isnan(taxa_aprovacao), NULL, taxa_aprovacao) AS taxa_aprovacao_ai_anterior,
        if(isnan(nota_saeb_lingua_portuguesa), NULL, nota_saeb_lingua_portuguesa)
            AS nota_saeb_lp_ai_anterior
    FROM education_index
    WHERE (ensino, anos_escolares, rede) = ('fundamental', 'iniciais (1-5)', 'publica')
)
FROM dated LEFT JOIN editions USING (edition, id_municipio)
