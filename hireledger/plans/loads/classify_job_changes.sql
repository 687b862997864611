SELECT job_id, change_type, open_versions FROM jobs_batch_verdicts
