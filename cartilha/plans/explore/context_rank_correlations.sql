-- Spearman's correlation of each municipal attribute with the municipal literacy rate.
WITH units AS (
    SELECT round(COLUMNS(* EXCLUDE (ano, id_municipio, n_alunos))::DOUBLE, 9)
    FROM $municipal_year_summary
    -- The row of nulls keeps every attribute when there are no municipalities.
    UNION ALL BY NAME SELECT NULL AS idhm
),
paired AS (
    SELECT feature, x, taxa_alfabetizacao AS y, x + y IS NOT NULL AS complete
    FROM units UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (taxa_alfabetizacao))))
),
ranked AS (
    SELECT
        feature,
        complete,
        rank() OVER (PARTITION BY feature, complete ORDER BY x)
            + (count(*) OVER (PARTITION BY feature, complete, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY feature, complete ORDER BY y)
            + (count(*) OVER (PARTITION BY feature, complete, y) - 1) / 2 AS y_rank
    FROM paired
)
SELECT
    feature,
    count(*) FILTER (complete) AS pairs,
    nullif(corr(x_rank, y_rank) FILTER (complete), 'NaN'::DOUBLE) AS spearman
FROM ranked
GROUP BY feature
