WITH cells AS (
    SELECT measure, label, numbers[measure_no] AS raw, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM history_rows, measures
)
SELECT measure, label, count(*) - count(raw) AS null_rows, count(raw) - count(x) AS non_finite_rows,
    count(x) AS finite_rows, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    stddev_samp(x) AS stddev_value, median(x) AS median_value
FROM cells GROUP BY ALL
