-- The pupils at the 1st and the 99th percentile of the score.
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY prob_alfabetizado, id_escore) - 1 AS position
    FROM scored_pupils
),
wanted AS (
    SELECT 'high_risk' AS exemplar, count(*) // 100 AS position FROM scored_pupils
    UNION ALL SELECT 'low_risk', count(*) - (count(*) + 99) // 100 FROM scored_pupils
)
SELECT exemplar, position, id_escore, id_municipio, id_escola, alfabetizado, prob_alfabetizado
FROM wanted JOIN placed USING (position)
