-- Each distinct score with the rows of both classes at it, from it upwards, and in all.
SELECT
    prob_alfabetizado AS threshold,
    count(*) FILTER (alfabetizado) AS pos,
    count(*) FILTER (NOT alfabetizado) AS neg,
    sum(pos) OVER (ORDER BY threshold DESC) AS pos_from,
    sum(neg) OVER (ORDER BY threshold DESC) AS neg_from,
    nullif(sum(pos) OVER (), 0) AS all_pos,
    nullif(sum(neg) OVER (), 0) AS all_neg
FROM scored_pupils
GROUP BY threshold
