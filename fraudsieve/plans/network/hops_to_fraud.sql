WITH RECURSIVE
links AS (SELECT DISTINCT user_id, device_id FROM txns WHERE user_id IS NOT NULL),
neighbours AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM links a JOIN links b USING (device_id)
),
reached(user_id, hops, source_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM txns WHERE label = 1 AND user_id IS NOT NULL
    UNION ALL
    SELECT other, min(hops) + 1, min(source_user_id) FROM reached JOIN neighbours USING (user_id)
    WHERE other NOT IN (SELECT user_id FROM recurring.reached) GROUP BY other
)
SELECT * FROM (SELECT DISTINCT user_id FROM links) LEFT JOIN reached USING (user_id)
