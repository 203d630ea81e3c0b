-- The targets of the table's newest snapshot.
SELECT * EXCLUDE (ano) RENAME (taxa_alfabetizacao AS taxa_base)
FROM literacy_targets
QUALIFY ano = max(ano) OVER ()
