WITH columns AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT columns.*, fields[column_no] AS field, nullif(field, '') AS v
    FROM columns LEFT JOIN body_lines b ON b.file_name = columns.file_name AND status = 'sound'
)
SELECT file_name, column_no, column_name,
    CASE
        WHEN bool_and(regexp_full_match(v, '-?\d+')) AND count(TRY_CAST(v AS INT)) = count(v)
            THEN 'int'
        WHEN bool_and(regexp_full_match(v, '-?\d+')) AND count(TRY_CAST(v AS BIGINT)) = count(v)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '-?\d+(\.\d+)?([eE][+-]?\d+)?|NaN|-?Inf')) THEN 'double'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(v) AS filled_values, count(field) - count(v) AS empty_values
FROM cells GROUP BY 1, 2, 3
