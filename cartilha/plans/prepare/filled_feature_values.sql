-- Each numeric feature of each pupil, before and after filling with the training median.
WITH numbers AS (
    SELECT
        id_aluno,
        ano,
        COLUMNS(* EXCLUDE (
            id_aluno, ano, id_municipio, id_escola, peso_aluno, alfabetizado, rede, regiao, sigla_uf
        ))::DOUBLE
    FROM $build_feature_table
    -- The row of nulls keeps every feature when there are no pupils.
    UNION ALL BY NAME SELECT NULL AS ano
),
long AS (
    FROM numbers UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (id_aluno, ano))))
),
middles AS (SELECT feature, median(raw) AS middle FROM long WHERE ano = 2023 GROUP BY feature)
SELECT *, coalesce(raw, middle) AS filled FROM long LEFT JOIN middles USING (feature)
