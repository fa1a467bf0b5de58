WITH stored AS (SELECT DISTINCT ON (txn_id) * FROM device_txns)
SELECT f.* EXCLUDE (message_id, received_at), s.flagged_fraud, f.message_id,
    if(s.txn_id IS NULL, 'inserted', 'updated') AS outcome
FROM txn_feed f LEFT JOIN stored s ON s.txn_id = f.txn_id
WHERE f.message_id IN (SELECT message_id FROM deliveries)
UNION ALL
SELECT *, NULL, 'kept' FROM stored WHERE txn_id NOT IN (SELECT txn_id FROM txn_feed)
