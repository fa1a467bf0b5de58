-- The steps are the edges of the lower convex hull of cumulative frauds over cumulative rows.
WITH RECURSIVE
cumulative AS MATERIALIZED (
    SELECT probability, sum(count(*)) OVER rising::BIGINT AS n,
        sum(sum(label)) OVER rising::BIGINT AS f
    FROM scored_txns WHERE model_name = 'champion' GROUP BY probability
    WINDOW rising AS (ORDER BY probability)
),
hull AS (
    SELECT 0 AS step_no, 0::BIGINT AS n, 0::BIGINT AS f, 0::DOUBLE AS min_probability,
        0::DOUBLE AS max_probability, 0::BIGINT AS txns, 0::BIGINT AS frauds
    UNION ALL
    SELECT step_no + 1, c.n, c.f, min(probability) OVER (), probability, c.n - h.n, c.f - h.f
    FROM hull h JOIN cumulative c ON c.n > h.n
    QUALIFY row_number() OVER (ORDER BY (c.f - h.f) / (c.n - h.n), c.n DESC) = 1
)
SELECT * EXCLUDE (n, f), frauds / txns AS calibrated FROM hull WHERE step_no > 0
