SELECT message_id, verdict_id, m.txn_id, decided_at,
    CASE verdict_label WHEN 1 THEN 'confirmed' WHEN 0 THEN 'cleared' ELSE 'undecided' END AS outcome
FROM messages m JOIN message_scores USING (message_id)
LEFT JOIN decided_verdicts v
    ON v.txn_id = m.txn_id AND decided_at BETWEEN received_at AND received_at + INTERVAL 7 DAY
WHERE model_name = 'champion' AND probability > 0.5
