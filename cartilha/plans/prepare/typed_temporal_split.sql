-- The feature rows of the two years with compact types.
SELECT
    if(ano = 2023, 'train', 'test') AS split,
    id_aluno, ano, id_municipio, id_escola, peso_aluno, alfabetizado::TINYINT AS alfabetizado,
    rede, regiao, sigla_uf,
    COLUMNS(* EXCLUDE (
        id_aluno, ano, id_municipio, id_escola, peso_aluno, alfabetizado, rede, regiao, sigla_uf
    ))::FLOAT
FROM $build_feature_table
WHERE ano IN (2023, 2024)
