-- The confusion matrix and its metrics per state and weighting.
SELECT
    sigla_uf,
    weighting,
    sum(w * y * (p >= 0.5)::INT) AS tp,
    sum(w * (1 - y) * (p >= 0.5)::INT) AS fp,
    sum(w * y * (p < 0.5)::INT) AS fn,
    sum(w * (1 - y) * (p < 0.5)::INT) AS tn,
    (tp + tn) / nullif(sum(w), 0) AS accuracy,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1,
    if(tp > 0, tp / (tp + fp), 0) AS "precision",
    if(tp > 0, tp / (tp + fn), 0) AS recall,
    sum(w * (y - p) ^ 2) / nullif(sum(w), 0) AS brier
FROM $weighted_scores JOIN $state_codes ON code = id_municipio[1:2]
GROUP BY sigla_uf, weighting
