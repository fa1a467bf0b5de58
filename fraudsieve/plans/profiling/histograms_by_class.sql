WITH cells AS (
    SELECT measure, label, numbers[measure_no] AS x FROM history_rows, measures WHERE isfinite(x)
),
bounds AS (
    SELECT measure, coalesce(min(x) - if(min(x) = max(x), 0.5, 0), 0) AS lo,
        coalesce(max(x) + if(min(x) = max(x), 0.5, 0), 1) AS hi
    FROM measures LEFT JOIN cells USING (measure) GROUP BY measure
),
bins AS (
    SELECT measure, bin::INT AS bin, lo + bin * ((hi - lo) / 20) AS lower_edge,
        if(bin = 19, hi, lo + (bin + 1) * ((hi - lo) / 20)) AS upper_edge
    FROM bounds, range(20) AS r(bin)
)
SELECT bins.*, count(*) FILTER (label = 1) AS frauds, count(*) FILTER (label = 0) AS non_frauds
FROM bins
LEFT JOIN cells ON cells.measure = bins.measure AND x >= lower_edge AND (x < upper_edge OR bin = 19)
GROUP BY ALL
