-- The enriched records once all have arrived.
SELECT * EXCLUDE (recebido_em), recebido_em
FROM $measured_pupils JOIN $municipal_context USING (ano, id_municipio)
