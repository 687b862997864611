WITH dated AS (
    SELECT *, lag(row_no) OVER (PARTITION BY job_id ORDER BY effective_date, row_no) AS previous_row_no
    FROM jobs_history WHERE effective_date IS NOT NULL
), pairs AS (
    SELECT new.job_id, date_trunc('month', new.effective_date)::DATE AS month, $jobs_differences AS cells
    FROM dated new JOIN dated old ON old.row_no = new.previous_row_no
)
SELECT month, column_name, count(*) AS changes, count(DISTINCT job_id) AS jobs,
    count(*) FILTER (width = 1) AS sole_changes
FROM (SELECT job_id, month, len(cells) AS width, unnest(cells, recursive := true) FROM pairs)
GROUP BY month, column_name
