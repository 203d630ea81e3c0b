-- The states from the lowest weighted literacy rate, against the national rate.
WITH rates AS (FROM $weighted_literacy_rates)
SELECT
    member AS sigla_uf,
    alunos,
    weighted_rate,
    100 * (weighted_rate - (SELECT weighted_rate FROM rates WHERE dimension = 'all'))
        AS points_above_national,
    (row_number() OVER (ORDER BY round(weighted_rate, 9) NULLS LAST, member))::INT AS position
FROM rates
WHERE dimension = 'sigla_uf'
