SELECT row_no, job_id, effective_date, IF(closed_now, $today - 1, end_date)::VARCHAR AS end_date, closed_now
FROM (
    SELECT *, coalesce(end_date = $open_end, false) AND coalesce(effective_date < $today, true)
        AND job_id NOT IN (SELECT id FROM crm_jobs WHERE extract_date <= $today) AS closed_now
    FROM jobs_history
)
