WITH counts AS (
    SELECT column_no, categories[column_no] AS category, count(*) AS n
    FROM history_rows, category_columns WHERE category IS NOT NULL GROUP BY 1, 2
),
by_column AS (
    SELECT column_no, coalesce(list(category ORDER BY n DESC, category) FILTER (n > 0), []) AS words
    FROM category_columns LEFT JOIN counts USING (column_no) GROUP BY 1
),
learned AS (SELECT list(words ORDER BY column_no) AS vocabularies FROM by_column),
encoded AS (
    SELECT txn_id, [
        [(word IS NOT DISTINCT FROM categories[i])::DOUBLE FOR word IN vocabularies[i]]
        FOR i IN range(1, 7)
    ] AS blocks
    FROM history_rows, learned
)
SELECT txn_id,
    blocks[1] AS device_type,
    blocks[2] AS connection_type,
    blocks[3] AS transaction_type,
    blocks[4] AS currency,
    blocks[5] AS authentication_method,
    blocks[6] AS vpn_usage
FROM encoded
