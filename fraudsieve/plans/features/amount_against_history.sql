WITH priced AS (
    SELECT * FROM (SELECT txn_id, user_id, currency, amount, event_time FROM txns)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT t.txn_id, count(o.amount) AS prior_txns, avg(o.amount) AS prior_mean,
    stddev_samp(o.amount) * (min(o.amount) < max(o.amount))::INT AS prior_stddev,
    (t.amount - prior_mean) / nullif(prior_stddev, 0) AS z_score
FROM priced t
LEFT JOIN priced o
    ON o.user_id = t.user_id AND o.currency = t.currency AND o.event_time < t.event_time
GROUP BY t.txn_id, t.amount
