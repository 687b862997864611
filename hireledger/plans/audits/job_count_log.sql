SELECT $today AS effective_date,
    (SELECT count(*) FROM jobs_today WHERE NOT is_deleted) AS source_job_count,
    (SELECT count(*) FROM jobs_open WHERE NOT is_deleted) AS warehouse_job_count
