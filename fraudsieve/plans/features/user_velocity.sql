WITH timed AS (SELECT txn_id, user_id, currency, amount, event_time FROM txns)
SELECT t.txn_id, t.user_id,
    count(*) FILTER (o.event_time > t.event_time - INTERVAL 1 HOUR) AS txns_1h,
    count(*) FILTER (o.event_time > t.event_time - INTERVAL 24 HOUR) AS txns_24h,
    round(coalesce(sum(o.amount) FILTER (
        o.event_time > t.event_time - INTERVAL 24 HOUR
        AND o.currency IS NOT DISTINCT FROM t.currency
    ), 0), 2) AS amount_24h,
    min(nullif(date_diff('minute', o.event_time, t.event_time), 0)) AS idle_minutes
FROM timed t JOIN timed o ON o.user_id = t.user_id AND o.event_time <= t.event_time
GROUP BY 1, 2
