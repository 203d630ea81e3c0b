-- The masked school ids that occur in the census of the same year.
WITH checked AS (
    SELECT
        ano,
        id_escola,
        EXISTS (FROM school_census c WHERE c.ano = p.ano AND c.id_escola = p.id_escola) AS found
    FROM $measured_pupils AS p
    WHERE id_escola IS NOT NULL
)
SELECT
    ano,
    count(DISTINCT id_escola) AS schools,
    count(DISTINCT id_escola) FILTER (found) AS matched_schools,
    matched_schools / schools AS match_share,
    count(*) FILTER (found) AS matched_rows
FROM checked
GROUP BY ano
