-- The share of municipalities that already meet the 2030 target.
SELECT
    count(gap_para_meta_2030) AS rated_rows,
    count(*) FILTER (gap_para_meta_2030 <= 0) AS attained_rows,
    attained_rows / nullif(rated_rows, 0) AS attained_share
FROM target_results
WHERE nivel = 'municipio' AND ano = 2024
