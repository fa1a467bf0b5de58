SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (received_at > event_time + INTERVAL 60 MINUTE) AS late_messages,
    count(*) FILTER (received_at < event_time) AS early_messages,
    count(*) FILTER (NOT usable) AS unusable_messages,
    count(*) FILTER (probability > 0.5) AS alerts, avg((probability > 0.5)::INT) AS alert_rate
FROM messages m
LEFT JOIN message_scores s ON s.message_id = m.message_id AND model_name = 'champion'
GROUP BY 1
