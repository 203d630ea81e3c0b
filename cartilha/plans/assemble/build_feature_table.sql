-- Each measured pupil with school size, territory and municipal context.
FROM $eligible_pupils JOIN $municipal_context USING (ano, id_municipio)
