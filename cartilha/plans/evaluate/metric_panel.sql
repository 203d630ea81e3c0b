-- Eight classification metrics under both weightings.
WITH steps AS (
    SELECT weighting, p, sum(w * y) AS pos, sum(w * (1 - y)) AS neg
    FROM (SELECT unnest(['plain', 'weighted']) AS weighting)
    LEFT JOIN $weighted_scores USING (weighting)
    GROUP BY weighting, p
),
running AS (
    SELECT *, sum(pos) OVER down AS pos_from, sum(neg) OVER down AS neg_from
    FROM steps
    WINDOW down AS (PARTITION BY weighting ORDER BY p DESC)
),
sums AS (
    SELECT
        weighting,
        1 - sum(pos * (neg_from - neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
        coalesce(sum(pos * pos_from / (pos_from + neg_from)) FILTER (pos > 0) / sum(pos), 0)
            AS pr_auc,
        sum(pos * (p >= 0.5)::INT) AS tp,
        sum(neg * (p >= 0.5)::INT) AS fp,
        sum(pos * (p < 0.5)::INT) AS fn,
        sum(neg * (p < 0.5)::INT) AS tn,
        sum(pos * (1 - p) ^ 2 + neg * p ^ 2) / nullif(sum(pos + neg), 0) AS brier
    FROM running
    GROUP BY weighting
)
SELECT
    weighting,
    roc_auc,
    pr_auc,
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1,
    if(tp > 0, tp / (tp + fp), 0) AS "precision",
    if(tp > 0, tp / (tp + fn), 0) AS recall,
    brier
FROM sums
