WITH ranked AS (
    SELECT column_name, categories[column_no] AS category, label, (probability > 0.5)::INT AS alert,
        rank() OVER (PARTITION BY column_name, category ORDER BY probability)
            + (count(*) OVER (PARTITION BY column_name, category, probability) - 1) / 2 AS place
    FROM scored_txns, category_columns WHERE model_name = 'champion'
)
SELECT column_name, category, count(*) AS txns, sum(label)::BIGINT AS frauds,
    sum(alert)::BIGINT AS alerts, avg(alert) FILTER (label = 1) AS recall,
    avg(alert) FILTER (label = 0) AS false_alarm_rate,
    (sum(place * label) - frauds * (frauds + 1) / 2) / nullif(frauds * sum(1 - label), 0) AS roc_auc
FROM ranked GROUP BY 1, 2
