SELECT latitude::INT AS latitude, longitude::INT AS longitude, count(*) AS txns,
    count(DISTINCT user_id) AS users, sum(label)::BIGINT AS frauds, avg(label) AS fraud_rate,
    count(*) FILTER (
        prev_point IS NOT NULL AND (prev_latitude <> latitude OR prev_longitude <> longitude)
    ) AS arrivals
FROM txns WHERE point IS NOT NULL GROUP BY 1, 2
