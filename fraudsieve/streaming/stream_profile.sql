SELECT day_of_week, if(label = 1, 'Fraud', 'Non-Fraud') AS label, count(*) AS txns,
    avg(amount) AS avg_amount
FROM txns GROUP BY 1, 2
