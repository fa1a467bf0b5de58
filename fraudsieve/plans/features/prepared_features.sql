SELECT txn_id, user_id, device_id, "timestamp", location, previous_login_location,
    device_type, connection_type, transaction_type, currency, authentication_method, vpn_usage,
    transaction_amount, frequency, response_time, access_frequency, click_rate,
    average_session_duration, anomaly_score, fraud_risk_score, label AS flagged_fraud,
    latitude, longitude, prev_latitude, prev_longitude, hour, day_of_week
FROM history_rows
