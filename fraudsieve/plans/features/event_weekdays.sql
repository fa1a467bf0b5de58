SELECT txn_id, "timestamp", day_of_week FROM history_rows
