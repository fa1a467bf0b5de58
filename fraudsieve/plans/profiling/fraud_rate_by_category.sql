SELECT column_name, categories[column_no] AS category, count(*) AS txns,
    count(DISTINCT user_id) AS users, sum(label)::BIGINT AS frauds, avg(label) AS fraud_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM txns) AS lift
FROM txns, category_columns GROUP BY 1, 2
