WITH days AS (
    SELECT currency, event_date, count(*) AS txns, sum(label)::BIGINT AS frauds,
        round(coalesce(sum(amount) FILTER (label = 1), 0), 2) AS fraud_amount
    FROM txns WHERE event_date IS NOT NULL GROUP BY ALL
)
SELECT *, (
    SELECT sum(w.frauds) / sum(w.txns) FROM days w
    WHERE w.currency IS NOT DISTINCT FROM d.currency
        AND w.event_date BETWEEN d.event_date - 6 AND d.event_date
) AS fraud_rate_7d
FROM days d
