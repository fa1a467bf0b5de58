WITH ranked AS (
    SELECT model_name, label, probability > 0.5 AS alert,
        rank() OVER (PARTITION BY model_name ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS place
    FROM scored_txns
)
SELECT model_name,
    count(*) FILTER (alert AND label = 1) AS true_pos,
    count(*) FILTER (alert AND label = 0) AS false_pos,
    count(*) FILTER (NOT alert AND label = 1) AS false_neg,
    count(*) FILTER (NOT alert AND label = 0) AS true_neg,
    avg((alert::INT = label)::INT) AS accuracy,
    (sum(place * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
FROM (SELECT DISTINCT model_name FROM forest_nodes) LEFT JOIN ranked USING (model_name) GROUP BY 1
