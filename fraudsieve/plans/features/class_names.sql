SELECT txn_id, flagged_fraud, if(label = 1, 'Fraud', 'Non-Fraud') AS class_name FROM history_rows
