-- How many test-year pupils live where last year's rate was published.
SELECT
    count(*) AS pupil_rows,
    count(taxa_municipal_2023) AS covered_rows,
    covered_rows / nullif(pupil_rows, 0) AS coverage,
    coalesce(coverage > 0.9, false) AS passed
FROM $measured_pupils LEFT JOIN $history_by_network_priority USING (id_municipio)
WHERE ano = 2024
