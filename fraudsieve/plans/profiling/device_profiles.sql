WITH main_types AS (
    SELECT device_id, device_type AS main_type FROM txns WHERE device_type IS NOT NULL
    GROUP BY device_id, device_type
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, device_type) = 1
)
SELECT device_id, count(*) AS txns, count(DISTINCT user_id) AS users, sum(label)::BIGINT AS frauds,
    avg(anomaly_score) FILTER (isfinite(anomaly_score)) AS mean_anomaly,
    min(event_time) AS first_seen, max(event_time) AS last_seen, main_type
FROM txns LEFT JOIN main_types USING (device_id) WHERE device_id IS NOT NULL GROUP BY ALL
