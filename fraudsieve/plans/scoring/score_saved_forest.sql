SELECT txn_id, user_id, device_id, if(probability > 0.5, 'Fraud', 'Not Fraud') AS prediction_class,
    probability AS fraud_probability
FROM scored_txns WHERE model_name = 'champion'
