WITH curve AS (
    SELECT row_number() OVER falling AS step_no, probability AS threshold,
        sum(sum(label)) OVER falling::BIGINT AS true_pos,
        sum(sum(1 - label)) OVER falling::BIGINT AS false_pos
    FROM scored_txns WHERE model_name = 'champion' GROUP BY probability
    WINDOW falling AS (ORDER BY probability DESC)
)
SELECT *, true_pos / nullif(max(true_pos) OVER (), 0) AS recall,
    false_pos / nullif(max(false_pos) OVER (), 0) AS false_alarm_rate,
    true_pos / (true_pos + false_pos) AS hit_rate
FROM curve
