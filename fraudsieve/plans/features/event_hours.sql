SELECT txn_id, "timestamp", hour FROM history_rows
