WITH RECURSIVE
links AS (
    SELECT DISTINCT user_id, device_id FROM txns WHERE user_id IS NOT NULL AND device_id IS NOT NULL
),
spread AS (
    SELECT 0 AS step, user_id, avg(label) AS own_rate, avg(label) AS risk
    FROM txns WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT step + 1, user_id, own_rate, (own_rate + coalesce(avg(device_risk), own_rate)) / 2
    FROM (
        SELECT *, CASE WHEN device_id IS NOT NULL
            THEN avg(risk) OVER (PARTITION BY device_id) END AS device_risk
        FROM spread LEFT JOIN links USING (user_id)
    )
    WHERE step < 10 GROUP BY step, user_id, own_rate
)
SELECT user_id, own_rate, risk FROM spread WHERE step = 10
