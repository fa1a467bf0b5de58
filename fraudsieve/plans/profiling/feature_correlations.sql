WITH variables AS (SELECT * FROM numeric_features UNION ALL SELECT 'label', 15),
vectors AS (SELECT list_append(numbers, label) AS v FROM txns WHERE usable)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    nullif(corr(v[a.feature_no], v[b.feature_no]), 'NaN') AS correlation
FROM variables a JOIN variables b ON a.feature < b.feature LEFT JOIN vectors ON true
GROUP BY ALL
