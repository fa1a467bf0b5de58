WITH RECURSIVE
links AS (SELECT DISTINCT user_id, device_id FROM txns WHERE user_id IS NOT NULL),
stars AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY device_id) AS other
    FROM links WHERE device_id IS NOT NULL
),
neighbours AS (SELECT user_id, other FROM stars UNION SELECT other, user_id FROM stars),
reach AS (
    SELECT DISTINCT user_id, user_id AS origin FROM links
    UNION
    SELECT other, origin FROM reach JOIN neighbours USING (user_id) WHERE origin < other
),
members AS (SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY 1),
rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users,
        count(DISTINCT device_id) AS ring_devices, count(*) AS ring_txns,
        sum(label)::BIGINT AS ring_frauds
    FROM txns JOIN members USING (user_id) GROUP BY 1
)
SELECT user_id, rings.* FROM members JOIN rings USING (ring_id)
