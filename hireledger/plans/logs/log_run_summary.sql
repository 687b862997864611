SELECT file_path, first_line_no, first(logged_at ORDER BY line_no) AS started_at,
    last(logged_at ORDER BY line_no) FILTER (logged_at IS NOT NULL) AS last_entry_at, count(*) AS line_count,
    count(*) FILTER (level = 'WARNING') AS warnings, count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS errors,
    count(*) FILTER (message = 'Run finished.') > 0 AS finished
FROM (
    SELECT *, max(line_no) FILTER (message = 'Starting Script.') OVER (PARTITION BY file_path ORDER BY line_no)
        AS first_line_no
    FROM parsed_lines
)
WHERE first_line_no IS NOT NULL
GROUP BY file_path, first_line_no
