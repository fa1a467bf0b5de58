WITH counts AS (
    SELECT column_no, categories[column_no] AS category, count(*) AS n
    FROM history_rows, category_columns WHERE category IS NOT NULL GROUP BY 1, 2
),
by_column AS (
    SELECT column_no, coalesce(list(category ORDER BY n DESC, category) FILTER (n > 0), []) AS words
    FROM category_columns LEFT JOIN counts USING (column_no) GROUP BY 1
),
learned AS (SELECT list(words ORDER BY column_no) AS vocabularies FROM by_column),
indexed AS (
    SELECT txn_id, [
        if(categories[i] IS NULL, len(vocabularies[i]),
            list_position(vocabularies[i], categories[i]) - 1)::DOUBLE
        FOR i IN range(1, 7)
    ] AS indexes
    FROM history_rows, learned
)
SELECT txn_id,
    indexes[1] AS device_type_index,
    indexes[2] AS connection_type_index,
    indexes[3] AS transaction_type_index,
    indexes[4] AS currency_index,
    indexes[5] AS authentication_method_index,
    indexes[6] AS vpn_usage_index
FROM indexed
