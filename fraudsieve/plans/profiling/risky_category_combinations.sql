WITH totals AS (SELECT count(*) AS n, sum(label) AS f FROM txns),
matches AS (
    SELECT label, bit_count(fixed)::INT AS conditions,
        [CASE WHEN (fixed >> i) & 1 = 1 THEN categories[i + 1] END FOR i IN range(6)] AS c
    FROM txns, range(1, 64) AS r(fixed) WHERE list_count(c) = conditions
)
SELECT c[1] AS device_type, c[2] AS connection_type, c[3] AS transaction_type, c[4] AS currency,
    c[5] AS authentication_method, c[6] AS vpn_usage, conditions, count(*) AS txns,
    sum(label)::BIGINT AS frauds, avg(label) / (f / n) AS lift
FROM matches, totals GROUP BY c, conditions, n, f
HAVING 200 * count(*) >= n AND frauds >= 1 AND frauds * n >= 2 * f * count(*)
