SELECT placement_id, job, p.is_deleted, job_id IS NOT NULL AS has_parent, closed_date AS job_closed_date
FROM placements_today p LEFT JOIN jobs_today ON job = job_id
WHERE $retained
