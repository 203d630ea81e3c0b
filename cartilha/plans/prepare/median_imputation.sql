-- Each numeric feature's training median, and what filling with it changes.
SELECT
    feature,
    middle IS NOT NULL AS kept,
    middle AS median,
    count(middle) FILTER (ano = 2023 AND raw IS NULL) AS train_filled,
    count(middle) FILTER (ano = 2024 AND raw IS NULL) AS test_filled,
    favg(filled) FILTER (ano = 2024 AND middle IS NOT NULL) AS test_mean
FROM $filled_feature_values
GROUP BY feature, middle
