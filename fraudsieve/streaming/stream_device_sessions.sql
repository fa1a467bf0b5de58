WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap
    FROM messages WHERE device_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY device_id ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(DISTINCT txn_id) AS txns,
    max(fraud_risk_score) FILTER (isfinite(fraud_risk_score)) AS max_risk
FROM numbered GROUP BY device_id, session_no
