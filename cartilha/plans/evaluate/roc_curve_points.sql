-- The ROC curve without points between two equal steps.
WITH corners AS (
    SELECT threshold, neg_from / all_neg AS fpr, pos_from / all_pos AS tpr
    FROM $score_thresholds
    WINDOW down AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER down = 1 OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER down
)
SELECT row_number() OVER (ORDER BY threshold DESC) AS point, * FROM corners
UNION ALL SELECT 0, NULL, 0, 0
