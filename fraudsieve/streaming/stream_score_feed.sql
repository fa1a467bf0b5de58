SELECT txn_id, d.message_id, user_id, device_id,
    CASE probability > 0.5 WHEN true THEN 'Fraud' WHEN false THEN 'Not Fraud' END
        AS prediction_class,
    probability AS fraud_probability
FROM deliveries d
LEFT JOIN message_scores s ON s.message_id = d.message_id AND model_name = 'champion'
