SELECT $jobs_listing, job_id IN (SELECT job_id FROM wh_jobs) AS was_stored
FROM jobs_repairs_merged
WHERE job_id IN (SELECT job_id FROM jobs_repairs_added)
