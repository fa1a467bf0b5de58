WITH scores AS (SELECT anomaly_score AS x FROM device_txns WHERE isfinite(anomaly_score)),
bounds AS (
    SELECT coalesce(min(x) - if(min(x) = max(x), 0.5, 0), 0) AS lo,
        coalesce(max(x) + if(min(x) = max(x), 0.5, 0), 1) AS hi
    FROM scores
),
bins AS (
    SELECT bin::INT AS bin, lo + bin * ((hi - lo) / 20) AS lower,
        if(bin = 19, hi, lo + (bin + 1) * ((hi - lo) / 20)) AS upper
    FROM bounds, range(20) AS r(bin)
)
SELECT bin, lower, upper, count(x) AS count
FROM bins LEFT JOIN scores ON x >= lower AND (x < upper OR bin = 19) GROUP BY ALL
