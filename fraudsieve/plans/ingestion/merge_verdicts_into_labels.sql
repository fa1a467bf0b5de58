SELECT txn_id, label AS old_label, coalesce(verdict_label, label) AS new_label,
    verdict_id, decided_at
FROM txns LEFT JOIN final_verdicts USING (txn_id)
