SELECT txn_id, latitude, longitude, prev_latitude, prev_longitude FROM history_rows
