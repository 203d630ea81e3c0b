-- Labels, scores and weights of all records, by year and attendance.
SELECT
    ano,
    CASE presenca WHEN 'Presente' THEN 'present' WHEN 'Ausente' THEN 'absent' ELSE 'other' END
        AS status,
    count(*) AS row_count,
    count(*) FILTER (alfabetizado) AS literate_rows,
    count(*) - count(proficiencia) AS unscored_rows,
    count(*) FILTER (alfabetizado <> (proficiencia >= 743)) AS contradicting_rows,
    count(*) - count(peso_aluno) AS unweighted_rows
FROM pupils
GROUP BY ano, status
