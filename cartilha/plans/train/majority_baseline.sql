-- How well the training year's more frequent label predicts the test year.
WITH measured AS (FROM $measured_pupils),
guessed AS (
    SELECT *, avg(alfabetizado::INT) FILTER (ano = 2023) OVER () > 0.5 AS majority_label
    FROM measured
)
SELECT
    majority_label,
    avg((alfabetizado = majority_label)::INT) FILTER (ano = 2023) AS train_share,
    count(*) FILTER (ano = 2024) AS test_rows,
    avg((alfabetizado = majority_label)::INT) FILTER (ano = 2024) AS accuracy,
    1 - accuracy AS brier,
    if(count(DISTINCT alfabetizado) FILTER (ano = 2024) = 2, 0.5::DOUBLE, NULL) AS roc_auc
FROM guessed
WHERE majority_label IS NOT NULL
GROUP BY majority_label
