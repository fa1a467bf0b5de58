WITH delays AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start,
        date_diff('minute', event_time, min(decided_at)) / 1440 AS days
    FROM txns LEFT JOIN decided_verdicts USING (txn_id)
    WHERE event_time IS NOT NULL
    GROUP BY txn_id, event_date, event_time
)
SELECT week_start, count(*) AS txns, count(days) AS reviewed,
    count(*) FILTER (days <= 1) AS within_1d,
    count(*) FILTER (days <= 7) AS within_7d,
    count(*) FILTER (days <= 30) AS within_30d,
    avg(days) AS mean_delay_days
FROM delays GROUP BY 1
