SELECT table_name, column_name,
    count(*) FILTER (class = 'null') AS null_cells, count(*) FILTER (class = 'blank') AS blank_cells,
    count(*) FILTER (class = 'unreadable') AS unreadable_cells, count(*) FILTER (class = 'good') AS good_cells
FROM (
    SELECT 'wh_jobs' AS table_name, * FROM jobs_cells
    UNION ALL SELECT 'wh_placements', * FROM placements_cells
    UNION ALL SELECT 'wh_users', * FROM users_cells
)
RIGHT JOIN (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('wh_jobs', 'wh_placements', 'wh_users') AND column_name != 'row_no'
) USING (table_name, column_name)
GROUP BY table_name, column_name
