WITH cells AS (
    SELECT measure, side, numbers[measure_no] AS x
    FROM (FROM txns UNION ALL FROM deliveries), measures WHERE isfinite(x)
),
shares AS (
    SELECT *,
        count(*) FILTER (side = 'history') OVER up_to
            / nullif(count(*) FILTER (side = 'history') OVER whole, 0) AS history_share,
        count(*) FILTER (side = 'feed') OVER up_to
            / nullif(count(*) FILTER (side = 'feed') OVER whole, 0) AS feed_share
    FROM cells WINDOW whole AS (PARTITION BY measure), up_to AS (PARTITION BY measure ORDER BY x)
)
SELECT measure, count(x) FILTER (side = 'history') AS history_values,
    count(x) FILTER (side = 'feed') AS feed_values,
    avg(x) FILTER (side = 'history') AS history_mean, avg(x) FILTER (side = 'feed') AS feed_mean,
    max(abs(history_share - feed_share)) AS max_cdf_gap
FROM measures LEFT JOIN shares USING (measure) GROUP BY measure
