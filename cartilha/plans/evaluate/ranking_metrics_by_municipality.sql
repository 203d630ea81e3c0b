-- ROC AUC and average precision within each municipality.
WITH running AS (
    SELECT
        *,
        sum(w * y) OVER down AS pos_from,
        sum(w * (1 - y)) OVER down AS neg_from,
        sum(w * (1 - y)) OVER (PARTITION BY id_municipio, weighting, p) AS neg_tied
    FROM $weighted_scores
    WINDOW down AS (PARTITION BY id_municipio, weighting ORDER BY p DESC)
),
figures AS (
    SELECT
        id_municipio,
        weighting,
        count(*) AS alunos,
        1 - sum(w * y * (neg_from - neg_tied / 2)) / nullif(sum(w * y) * sum(w * (1 - y)), 0)
            AS roc_auc,
        coalesce(sum(w * pos_from / (pos_from + neg_from)) FILTER (w * y > 0) / sum(w * y), 0)
            AS pr_auc
    FROM running
    GROUP BY id_municipio, weighting
)
SELECT
    plain.* EXCLUDE (weighting),
    weighted.roc_auc AS weighted_roc_auc,
    weighted.pr_auc AS weighted_pr_auc
FROM figures plain JOIN figures weighted USING (id_municipio)
WHERE plain.weighting = 'plain' AND weighted.weighting = 'weighted'
