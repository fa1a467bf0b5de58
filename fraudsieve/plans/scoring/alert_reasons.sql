WITH roots AS (
    SELECT count(*) AS trees, avg(share) AS base_probability
    FROM nodes WHERE model_name = 'champion' AND node_no = 0
),
credits AS (
    SELECT child.model_name, child.tree_no, child.node_no, parent.feature,
        child.share - parent.share AS credit
    FROM nodes parent JOIN nodes child USING (model_name, tree_no)
    WHERE child.node_no IN (parent.left_no, parent.right_no) AND model_name = 'champion'
),
alerts AS (
    SELECT side, message_id AS row_id, txn_id, model_name, probability
    FROM deliveries JOIN message_scores USING (message_id) WHERE probability > 0.5
)
SELECT txn_id, feature, sum(credit / trees) AS contribution, base_probability,
    probability AS fraud_probability
FROM alerts
JOIN walks USING (side, row_id, model_name) JOIN credits USING (model_name, tree_no, node_no), roots
GROUP BY ALL
