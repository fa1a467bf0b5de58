WITH stops AS (
    SELECT txn_id, user_id, point, lag(txn_id) OVER trip AS prev_txn_id,
        lag(point) OVER trip AS origin,
        date_diff('minute', lag(event_time) OVER trip, event_time) AS gap_minutes
    FROM txns WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND point IS NOT NULL
    WINDOW trip AS (PARTITION BY user_id ORDER BY event_time, txn_id)
)
SELECT txn_id, user_id, prev_txn_id,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(point.lat - origin.lat) / 2), 2)
        + cos(radians(point.lat)) * cos(radians(origin.lat))
            * pow(sin(radians(point.lon - origin.lon) / 2), 2)
    )) AS distance_km,
    gap_minutes
FROM stops WHERE distance_km > 100 AND distance_km > 15 * gap_minutes
