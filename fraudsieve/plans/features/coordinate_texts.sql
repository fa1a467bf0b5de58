SELECT txn_id, lat_text AS latitude, lon_text AS longitude,
    prev_lat_text AS prev_latitude, prev_lon_text AS prev_longitude
FROM history_rows
