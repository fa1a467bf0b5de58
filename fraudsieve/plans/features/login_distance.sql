SELECT txn_id, point.lat AS lat, point.lon AS lon,
    prev_point.lat AS prev_lat, prev_point.lon AS prev_lon,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(point.lat - prev_point.lat) / 2), 2)
        + cos(radians(point.lat)) * cos(radians(prev_point.lat))
            * pow(sin(radians(point.lon - prev_point.lon) / 2), 2)
    )) AS distance_km
FROM txns
