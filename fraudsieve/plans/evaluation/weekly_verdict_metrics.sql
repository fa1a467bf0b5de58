SELECT model_name, date_trunc('week', event_date)::DATE AS week_start, count(*) AS txns,
    count(*) FILTER (probability > 0.5) AS alerts, count(verdict_label) AS reviewed,
    avg(verdict_label) FILTER (probability > 0.5) AS hit_rate,
    avg((probability > 0.5)::INT) FILTER (verdict_label = 1) AS recall,
    avg(((probability > 0.5)::INT = verdict_label)::INT) AS accuracy
FROM deliveries JOIN message_scores USING (message_id) LEFT JOIN final_verdicts USING (txn_id)
GROUP BY 1, 2
