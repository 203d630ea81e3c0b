-- Measured pupils by label and by network.
SELECT
    column_name,
    member,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, member))::INT AS position
FROM (SELECT alfabetizado::VARCHAR AS alfabetizado, rede FROM $measured_pupils)
UNPIVOT (member FOR column_name IN (alfabetizado, rede))
GROUP BY column_name, member
