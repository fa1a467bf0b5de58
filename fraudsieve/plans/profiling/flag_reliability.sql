SELECT flagged_fraud, label, count(*) AS txns, count(verdict_label) AS reviewed,
    count(*) FILTER (verdict_label <> label) AS overturned,
    avg((verdict_label <> label)::INT) AS overturn_rate
FROM txns LEFT JOIN final_verdicts USING (txn_id) GROUP BY 1, 2
