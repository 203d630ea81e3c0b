-- Each municipality's published 2023 result, from its broadest public network.
WITH listed AS (
    SELECT
        *, list_position(['Publica (Estadual e Municipal)', 'Municipal', 'Estadual'], rede) AS place
    FROM indicator_history
)
SELECT
    id_municipio,
    rede,
    taxa_alfabetizacao AS taxa_municipal_2023,
    media_portugues AS media_portugues_2023
FROM listed
WHERE ano = 2023 AND place IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY place) = 1
