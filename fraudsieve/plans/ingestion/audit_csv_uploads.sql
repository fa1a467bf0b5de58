WITH expected AS (SELECT list(column_name) AS wanted FROM (DESCRIBE device_txns)),
counts AS (
    SELECT file_name, h.lowered,
        count(*) FILTER (status = 'sound') AS sound_lines,
        count(*) FILTER (status = 'skipped') AS skipped_lines,
        count(*) FILTER (status = 'malformed') AS malformed_lines,
        min(line_no) FILTER (status = 'malformed') AS first_malformed
    FROM headers h LEFT JOIN body_lines USING (file_name) GROUP BY ALL
)
SELECT file_name,
    list_sort([n FOR n IN wanted IF NOT list_contains(lowered, n)]) AS missing_columns,
    list_sort([n FOR n IN lowered IF NOT list_contains(wanted, n)]) AS extra_columns,
    sound_lines, skipped_lines, malformed_lines, first_malformed,
    sound_lines > 0 AND list_has_all(['txn_id', 'flagged_fraud'], missing_columns) AS can_score,
    sound_lines > 0 AND list_has_all(['txn_id'], missing_columns) AS can_train
FROM counts, expected
