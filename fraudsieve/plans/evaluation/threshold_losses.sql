WITH decisions AS (
    SELECT currency, step / 20 AS threshold, probability * 20 >= step AS alerted, label,
        label * greatest(transaction_amount, 0) AS loss
    FROM scored_txns, range(20) steps(step) WHERE model_name = 'champion'
)
SELECT currency, threshold, count(*) FILTER (alerted) AS alerts,
    count(*) FILTER (alerted AND label = 1) AS frauds_stopped,
    coalesce(sum(loss) FILTER (alerted), 0) AS amount_stopped,
    coalesce(sum(loss) FILTER (NOT alerted), 0) AS amount_lost
FROM decisions GROUP BY 1, 2
