WITH ranked AS (
    SELECT feature, label, numbers[feature_no] AS x,
        rank() OVER (PARTITION BY feature ORDER BY x)
            + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS place
    FROM txns, numeric_features WHERE isfinite(x)
)
SELECT feature, count(*) FILTER (label = 1) AS frauds, count(*) FILTER (label = 0) AS non_frauds,
    (sum(place * label) - frauds * (frauds + 1) / 2) / nullif(frauds * non_frauds, 0) AS roc_auc
FROM numeric_features LEFT JOIN ranked USING (feature) GROUP BY feature
