-- Each municipality in the test year, as it enters segmentation.
SELECT
    id_municipio,
    idhm, renda_pc, prop_pobreza_criancas, taxa_analfabetismo_15_mais, ideb_ai_publica_anterior,
    pct_internet, pct_escolas_urbanas, pib_per_capita_ano_anterior,
    avg(alfabetizado::INT) AS taxa_2024,
    regiao
FROM $build_feature_table
WHERE ano = 2024
GROUP BY ALL
