WITH live AS (
    SELECT model_name, date_trunc('week', event_date)::DATE AS week_start, probability
    FROM deliveries JOIN message_scores USING (message_id)
),
live_shares AS (
    SELECT model_name, week_start, bin, count(*) AS txns, avg(probability) AS mean_probability,
        (count(*) FILTER (least(floor(probability * 10), 9) = bin) + 0.5) / (count(*) + 5) AS share
    FROM live, range(10) bins(bin) GROUP BY 1, 2, 3
),
past_shares AS (
    SELECT model_name, bin,
        (count(*) FILTER (least(floor(probability * 10), 9) = bin) + 0.5) / (count(*) + 5) AS past
    FROM scored_txns, range(10) bins(bin) GROUP BY 1, 2
)
SELECT model_name, week_start, max(txns) AS txns, max(mean_probability) AS mean_probability,
    sum((share - past) * ln(share / past)) AS stability_index
FROM live_shares LEFT JOIN past_shares USING (model_name, bin) GROUP BY 1, 2
