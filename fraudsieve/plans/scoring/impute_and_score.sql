WITH RECURSIVE medians AS (
    SELECT list(median ORDER BY feature_no) AS fill_numbers
    FROM (
        SELECT feature_no,
            quantile_disc(numbers[feature_no], 0.5) FILTER (isfinite(numbers[feature_no])) AS median
        FROM numeric_features LEFT JOIN txns ON true GROUP BY 1
    )
),
category_counts AS (
    SELECT column_no, categories[column_no] AS value, count(categories[column_no]) AS txn_count
    FROM category_columns LEFT JOIN txns ON true GROUP BY ALL
),
modes AS (
    SELECT list(value ORDER BY column_no) AS fill_categories
    FROM (FROM category_counts
        QUALIFY row_number() OVER (PARTITION BY column_no ORDER BY txn_count DESC, value) = 1)
),
completed AS (
    SELECT txn_id,
        [CASE WHEN isfinite(numbers[n]) THEN numbers[n] ELSE fill_numbers[n] END
            FOR n IN range(1, 15)] AS filled_numbers,
        [coalesce(categories[n], fill_categories[n]) FOR n IN range(1, 7)] AS filled_categories
    FROM deliveries, medians, modes
),
gaps AS (
    SELECT txn_id, list(feature ORDER BY feature_no) AS missing_inputs
    FROM (
        SELECT txn_id, feature, feature_no FROM deliveries, numeric_features
        WHERE isfinite(numbers[feature_no]) IS NOT TRUE
        UNION ALL
        SELECT txn_id, column_name, 14 + column_no FROM deliveries, category_columns
        WHERE categories[column_no] IS NULL
    ) GROUP BY 1
),
champion AS (FROM nodes WHERE model_name = 'champion'),
filled_walks AS (
    SELECT txn_id, tree_no, node_no FROM completed, champion
    WHERE node_no = 0 AND list_count(filled_numbers) + list_count(filled_categories) = 20
    UNION ALL
    SELECT txn_id, tree_no,
        CASE WHEN coalesce(
            filled_numbers[feature_no] > threshold, filled_categories[column_no] = category
        ) THEN right_no ELSE left_no END
    FROM filled_walks JOIN champion USING (tree_no, node_no) JOIN completed USING (txn_id)
    WHERE node_kind <> 'leaf'
),
filled_scores AS (
    SELECT txn_id, round(avg(share), 9) AS fraud_probability
    FROM filled_walks JOIN champion USING (tree_no, node_no) WHERE node_kind = 'leaf' GROUP BY 1
)
SELECT txn_id, coalesce(missing_inputs, []) AS missing_inputs,
    CASE fraud_probability > 0.5 WHEN true THEN 'Fraud' WHEN false THEN 'Not Fraud' END
        AS prediction_class,
    fraud_probability
FROM completed LEFT JOIN gaps USING (txn_id) LEFT JOIN filled_scores USING (txn_id)
