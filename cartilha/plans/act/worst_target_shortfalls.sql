-- The head of the shortfall list, with labels.
SELECT
    position::INT AS position,
    id_municipio,
    nome || ' (' || sigla_uf || ')' AS label,
    taxa_prevista,
    meta_2025,
    gap_previsto_meta_2025
FROM $target_shortfall_list
WHERE position <= 15
