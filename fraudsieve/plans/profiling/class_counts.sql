SELECT label AS flagged_fraud, if(label = 1, 'Fraud', 'Non-Fraud') AS label, count(*) AS count
FROM history_rows GROUP BY 1
