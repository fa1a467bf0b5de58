SELECT model_name, least(floor(10 * probability), 9)::INT AS bin, count(*) AS txns,
    avg(probability) AS mean_probability, avg(label) AS fraud_rate,
    avg(pow(probability - label, 2)) AS brier_score
FROM scored_txns GROUP BY 1, 2
