SELECT txn_id, a.probability AS champion_probability, b.probability AS challenger_probability,
    if(a.probability > 0.5, 'champion', 'challenger') AS alerted_by, verdict_label
FROM deliveries
JOIN message_scores a USING (message_id) JOIN message_scores b USING (message_id)
LEFT JOIN final_verdicts USING (txn_id)
WHERE a.model_name = 'champion' AND b.model_name = 'challenger'
    AND (a.probability > 0.5) <> (b.probability > 0.5)
