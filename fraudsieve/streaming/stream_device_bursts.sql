SELECT device_id, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
    count(DISTINCT txn_id) AS txns, count(DISTINCT user_id) AS users
FROM messages, unnest([0, 5]) AS b(back) WHERE device_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT txn_id) >= 5
