-- The mean municipal literacy rate by share of urban schools.
SELECT
    CASE
        WHEN pct_escolas_urbanas <= 0.25 THEN 'rural'
        WHEN pct_escolas_urbanas <= 0.75 THEN 'mixed'
        ELSE 'urban'
    END AS band,
    count(*) AS units,
    avg(taxa_alfabetizacao) AS mean_rate
FROM $municipal_year_summary
WHERE pct_escolas_urbanas IS NOT NULL
GROUP BY band
