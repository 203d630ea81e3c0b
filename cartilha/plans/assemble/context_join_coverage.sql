-- The pupils and municipalities that lack each source of context, per year.
WITH gaps AS (
    SELECT
        ano,
        id_municipio,
        n_escolas_anos_iniciais IS NULL AS school_census,
        populacao IS NULL AS population,
        pib_per_capita_ano_anterior IS NULL AS gdp,
        idhm IS NULL AS development_atlas,
        ideb_ai_publica_anterior IS NULL AS education_index
    FROM $build_feature_table
)
SELECT
    ano,
    source,
    count(*) AS pupil_rows,
    count(*) FILTER (missing) AS missing_rows,
    missing_rows / pupil_rows AS missing_share,
    count(DISTINCT id_municipio) FILTER (missing) AS missing_municipalities
FROM gaps UNPIVOT (missing FOR source IN (COLUMNS(* EXCLUDE (ano, id_municipio))))
GROUP BY ano, source
