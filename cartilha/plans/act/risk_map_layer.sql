-- Every shape with the risk of its municipality.
SELECT id_municipio, geometry, risco_previsto AS risco, risco IS NOT NULL AS has_data
FROM (SELECT code_muni::BIGINT::VARCHAR AS id_municipio, geometry FROM boundaries)
LEFT JOIN $municipal_risk USING (id_municipio)
