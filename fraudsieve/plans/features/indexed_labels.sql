WITH classes AS (
    SELECT flagged_fraud AS spelling,
        (row_number() OVER (ORDER BY count(flagged_fraud) DESC, flagged_fraud) - 1)::DOUBLE AS label
    FROM device_txns GROUP BY 1
)
SELECT txn_id, flagged_fraud, label
FROM device_txns JOIN classes ON spelling IS NOT DISTINCT FROM flagged_fraud
