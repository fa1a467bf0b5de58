WITH timed AS (
    SELECT user_id, device_id, event_time,
        min(event_time) FILTER (label = 1) OVER (PARTITION BY user_id) AS onset
    FROM txns WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
exposures AS (
    SELECT *, event_time >= onset - INTERVAL 720 HOUR AS is_victim FROM timed
    WHERE device_id IS NOT NULL AND (onset IS NULL OR event_time < onset)
),
devices AS (
    SELECT device_id, count(DISTINCT user_id) AS exposed_users,
        count(DISTINCT user_id) FILTER (is_victim) AS victims,
        min(onset) FILTER (is_victim) AS first_onset, max(onset) FILTER (is_victim) AS last_onset
    FROM exposures GROUP BY 1
)
SELECT *, victims / exposed_users / (SELECT sum(victims) / sum(exposed_users) FROM devices) AS lift
FROM devices WHERE victims > 0
