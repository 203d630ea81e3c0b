-- The quality of the scores received on each UTC day.
SELECT
    make_timestamp(epoch_us(recebido_em))::DATE AS received_day,
    count(*) AS row_count,
    avg(prob_alfabetizado) AS mean_prob,
    avg(alfabetizado::INT) AS observed_rate,
    avg((prob_alfabetizado < 0.5)::INT) AS flagged_share,
    avg((alfabetizado = (prob_alfabetizado >= 0.5))::INT) AS accuracy,
    avg((prob_alfabetizado - alfabetizado::INT) ^ 2) AS brier
FROM scored_pupils
GROUP BY received_day
