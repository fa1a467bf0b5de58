SELECT grain,
    CASE WHEN grain IN ('weekday_hour', 'weekday') THEN day_of_week END AS day_of_week,
    CASE WHEN grain IN ('weekday_hour', 'hour') THEN hour END AS hour,
    count(*) AS row_count, sum(label)::BIGINT AS frauds, avg(label) AS fraud_rate,
    avg(amount) AS avg_amount
FROM history_rows, unnest(['weekday_hour', 'weekday', 'hour', 'total']) AS g(grain)
GROUP BY 1, 2, 3
