-- The precision-recall curve.
WITH thresholds AS (FROM $score_thresholds)
SELECT
    row_number() OVER (ORDER BY threshold) - 1 AS point,
    threshold,
    pos_from / (pos_from + neg_from) AS "precision",
    coalesce(pos_from / all_pos, 1) AS recall
FROM thresholds
UNION ALL SELECT count(*), NULL, 1, 0 FROM thresholds
