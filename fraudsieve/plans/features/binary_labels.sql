SELECT txn_id, flagged_fraud, label FROM history_rows
