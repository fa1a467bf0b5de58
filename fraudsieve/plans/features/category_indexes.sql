SELECT column_name, categories[column_no] AS category, count(*) AS row_count,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT
        AS category_index
FROM history_rows, category_columns WHERE category IS NOT NULL GROUP BY 1, 2
