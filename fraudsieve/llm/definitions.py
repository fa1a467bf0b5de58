"""Reference DuckDB SQL for the results in ``queries`` that can be expressed in SQL."""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
line_windows AS (
    SELECT doc_id, line_no,
        line || chr(10) || lead(line) OVER later || chr(10) || lead(line, 2) OVER later AS passage
    FROM lines
    WINDOW later AS (PARTITION BY doc_id ORDER BY line_no)
),
repeats AS (
    SELECT doc_id, line_no FROM line_windows
    WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, line_no) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(line_no, line_no + 3)) AS line_no, true AS is_cut
    FROM repeats
)
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_cut IS NULL), '')
    END AS text,
    count(is_cut) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, line_no)
GROUP BY doc_id
"""
