-- Each numeric feature's training mean and spread, and the test year on that scale.
SELECT
    feature,
    favg(filled) FILTER (ano = 2023) AS center,
    if(count(DISTINCT filled) FILTER (ano = 2023) = 1, 1, stddev_pop(filled) FILTER (ano = 2023))
        AS scale,
    (min(filled) FILTER (ano = 2024) - center) / scale AS test_min,
    (favg(filled) FILTER (ano = 2024) - center) / scale AS test_mean,
    (max(filled) FILTER (ano = 2024) - center) / scale AS test_max
FROM $filled_feature_values
WHERE middle IS NOT NULL
GROUP BY feature
