-- The confusion matrix at 0.5, normalised within each true class.
SELECT
    actual,
    predicted,
    count(*) FILTER (predicted = (prob_alfabetizado >= 0.5)) AS row_count,
    row_count / greatest(count(alfabetizado), 1) AS share
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) cells (actual, predicted)
LEFT JOIN scored_pupils ON alfabetizado = actual
GROUP BY actual, predicted
