-- Mean score against observed rate per decile. An edge lies strictly below a score exactly when
-- its position comes before the first row with that score.
WITH placed AS (
    SELECT *, rank() OVER (ORDER BY prob_alfabetizado) - 1 AS lower_rows, count(*) OVER () AS n
    FROM scored_pupils
)
SELECT
    len([j FOR j IN range(1, 10) IF (n - 1) * j < 10 * lower_rows])::INT AS bin,
    count(*) AS row_count,
    avg(prob_alfabetizado) AS mean_prob,
    avg(alfabetizado::INT) AS observed_rate
FROM placed
GROUP BY bin
