WITH entries AS (
    SELECT *, lead(line_no) OVER (PARTITION BY file_path ORDER BY line_no) AS next_entry
    FROM parsed_lines WHERE level IS NOT NULL
)
SELECT file_path, line_no, level, logged_at, message, (
    SELECT string_agg(l.line, chr(10) ORDER BY l.line_no)
    FROM parsed_lines l
    WHERE l.file_path = e.file_path AND l.line_no > e.line_no AND coalesce(l.line_no < next_entry, true)
) AS detail
FROM entries e
WHERE file_path LIKE '%.log' AND level IN ('WARNING', 'ERROR', 'CRITICAL') AND line NOT LIKE '%Atribute%'
