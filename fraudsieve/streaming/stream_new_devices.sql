SELECT user_id, device_id, message_id, txn_id, received_at,
    (SELECT count(DISTINCT user_id) FROM device_txns h WHERE h.device_id = m.device_id)
        AS other_users
FROM messages m
SEMI JOIN device_txns known USING (user_id) ANTI JOIN device_txns used USING (user_id, device_id)
WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, device_id ORDER BY received_at, message_id) = 1
