-- What flagging the pupils below each cut-off would catch.
SELECT
    threshold,
    count(id_escore) AS flagged_rows,
    count(*) FILTER (NOT alfabetizado)
        / (SELECT nullif(count(*), 0) FROM scored_pupils WHERE NOT alfabetizado) AS recall_at_risk,
    coalesce(avg(1 - alfabetizado::INT), 0) AS precision_at_risk,
    count(id_escore) / (SELECT nullif(count(*), 0) FROM scored_pupils) AS flagged_share
FROM (SELECT unnest([0.3e0, 0.4e0, 0.5e0, 0.6e0, 0.7e0]) AS threshold)
LEFT JOIN scored_pupils ON prob_alfabetizado < threshold
GROUP BY threshold
