WITH counts AS (
    SELECT column_no, categories[column_no] AS category, count(*) AS n
    FROM history_rows, category_columns WHERE usable GROUP BY 1, 2
),
by_column AS (
    SELECT column_no, coalesce(list(category ORDER BY n DESC, category) FILTER (n > 0), []) AS words
    FROM category_columns LEFT JOIN counts USING (column_no) GROUP BY 1
),
learned AS (SELECT list(words ORDER BY column_no) AS vocabularies FROM by_column)
SELECT txn_id,
    numbers || flatten([
        [(word = categories[i])::DOUBLE FOR word IN vocabularies[i]] FOR i IN range(1, 7)
    ]) AS features
FROM history_rows, learned WHERE usable
