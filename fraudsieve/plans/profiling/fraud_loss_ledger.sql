WITH current_txns AS (
    SELECT txn_id, currency, event_date, amount FROM deliveries
    UNION ALL
    SELECT txn_id, currency, event_date, amount FROM txns ANTI JOIN deliveries USING (txn_id)
),
priced AS (
    SELECT txn_id, event_date,
        amount * CASE WHEN currency = 'USD' THEN 1 ELSE (
            SELECT arg_max(usd_per_unit, (rate_date, rate_id)) FROM exchange_rates r
            WHERE r.currency = t.currency AND rate_date <= event_date
                AND isfinite(usd_per_unit) AND usd_per_unit > 0
        ) END AS usd
    FROM current_txns t
),
entries AS (
    SELECT txn_id, decided_at, verdict_label - lag(verdict_label, 1, 0) OVER (
        PARTITION BY txn_id ORDER BY decided_at, verdict_id
    ) AS change
    FROM decided_verdicts QUALIFY change <> 0
),
months AS (
    SELECT date_trunc('month', event_date)::DATE AS event_month,
        date_trunc('month', decided_at)::DATE AS booking_month,
        count(*) FILTER (change > 0) AS bookings, count(*) FILTER (change < 0) AS reversals,
        count(*) FILTER (usd IS NULL) AS unpriced_entries,
        coalesce(sum(usd) FILTER (change > 0), 0) AS booked,
        coalesce(sum(usd) FILTER (change < 0), 0) AS reversed
    FROM entries JOIN priced USING (txn_id) GROUP BY ALL
)
SELECT * EXCLUDE (booked, reversed), round(booked, 2) AS booked_usd,
    round(reversed, 2) AS reversed_usd,
    round(sum(booked - reversed) OVER (PARTITION BY event_month ORDER BY booking_month), 2)
        AS standing_usd
FROM months
