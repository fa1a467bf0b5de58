WITH spreads AS (
    SELECT measure_no, stddev_pop(numbers[measure_no]) AS stddev
    FROM txns, measures WHERE usable GROUP BY 1
),
scales AS (SELECT list(nullif(stddev, 0) ORDER BY measure_no) AS stddevs FROM spreads),
pairs AS (
    SELECT a.txn_id, c.txn_id AS case_txn_id, sqrt(coalesce(list_sum([
        pow((a.numbers[i] - c.numbers[i]) / stddevs[i], 2) FOR i IN range(1, 9)
    ]), 0)) AS distance
    FROM deliveries a JOIN message_scores s USING (message_id), txns c, scales
    WHERE s.model_name = 'champion' AND s.probability > 0.5
        AND c.usable AND c.label = 1 AND c.txn_id <> a.txn_id
)
SELECT txn_id,
    row_number() OVER (PARTITION BY txn_id ORDER BY distance, case_txn_id)::INT AS neighbour_no,
    case_txn_id, distance
FROM pairs QUALIFY neighbour_no <= 5
