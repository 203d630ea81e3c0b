-- All context of each year and municipality that has measured pupils.
WITH units AS (SELECT DISTINCT ano, id_municipio FROM $measured_pupils),
economy AS (SELECT DISTINCT * EXCLUDE (id_aluno) FROM $lagged_gdp_per_capita),
atlas AS (SELECT DISTINCT * EXCLUDE (ano) FROM development_atlas WHERE ano = 2010),
education AS (SELECT DISTINCT * EXCLUDE (id_aluno, edition) FROM $prior_edition_attach)
FROM units
LEFT JOIN $census_infrastructure_shares USING (ano, id_municipio)
LEFT JOIN economy USING (ano, id_municipio)
LEFT JOIN atlas USING (id_municipio)
LEFT JOIN education USING (ano, id_municipio)
