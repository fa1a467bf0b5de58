WITH faults AS (
    SELECT txn_id, feature_no AS input_no, feature AS name FROM txns, numeric_features
    WHERE isfinite(numbers[feature_no]) IS NOT TRUE
    UNION ALL
    SELECT txn_id, 14 + column_no, column_name FROM txns, category_columns
    WHERE categories[column_no] IS NULL
)
SELECT txn_id, (SELECT count(*) FROM device_txns d WHERE d.txn_id = faults.txn_id) AS copies,
    list(name ORDER BY input_no) AS bad_inputs
FROM faults GROUP BY txn_id
