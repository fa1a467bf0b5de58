WITH riskiest AS (
    SELECT event_date, user_id, txn_id, device_id, probability AS fraud_probability,
        count(*) OVER (PARTITION BY event_date, user_id) AS user_txns
    FROM deliveries JOIN message_scores USING (message_id)
    WHERE model_name = 'champion' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_date, user_id ORDER BY probability DESC, txn_id
    ) = 1
)
SELECT event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY fraud_probability DESC, user_id)::INT
        AS queue_no,
    * EXCLUDE (event_date)
FROM riskiest QUALIFY queue_no <= 20
