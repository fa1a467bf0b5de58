SELECT event_date, count(*) AS txns, count(*) FILTER (probability > 0.5) AS alerts,
    avg(probability) AS mean_probability, min(txn_id) AS min_txn_id, max(txn_id) AS max_txn_id
FROM scored_txns WHERE model_name = 'challenger' GROUP BY 1
