WITH standing AS (
    SELECT t.txn_id, v.verdict_label
    FROM txns t
    JOIN txns o ON o.user_id = t.user_id AND o.txn_id <> t.txn_id
    JOIN decided_verdicts v ON v.txn_id = o.txn_id AND v.decided_at < t.event_time
    QUALIFY row_number() OVER (
        PARTITION BY t.txn_id, o.txn_id ORDER BY v.decided_at DESC, v.verdict_id DESC
    ) = 1
)
SELECT txn_id, user_id, count(verdict_label) AS reviewed_before,
    count(*) FILTER (verdict_label = 1) AS frauds_before
FROM txns LEFT JOIN standing USING (txn_id)
WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
