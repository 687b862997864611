SELECT row_no, job_id, effective_date, IF(reopened, $open_end, end_date)::VARCHAR AS end_date, reopened
FROM (
    SELECT *, effective_date IS NOT NULL
        AND coalesce(end_date >= DATE '2025-06-30' AND end_date != $open_end, false) AS reopened
    FROM jobs_history
)
WHERE effective_date IS NULL OR effective_date <= DATE '2025-06-30'
