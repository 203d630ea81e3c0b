-- Each well-supported municipality's predicted rate against its target of every year.
WITH yearly AS (
    SELECT id_municipio, right(target, 4)::INT AS target_year, avg(value) AS meta
    FROM $latest_target_snapshot UNPIVOT INCLUDE NULLS (value FOR target IN (COLUMNS('^meta_')))
    GROUP BY id_municipio, target_year
)
SELECT
    id_municipio,
    target_year,
    1 - risco_previsto AS taxa_prevista,
    meta,
    100 * taxa_prevista - meta AS gap,
    coalesce(gap < 0, false) AS below_target
FROM $municipal_risk JOIN yearly USING (id_municipio)
WHERE alunos >= 100
