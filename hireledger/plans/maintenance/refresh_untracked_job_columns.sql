SELECT job_id, old.row_no, old.effective_date, old.status,
    new.days_open, new.last_modified_by_id, new.last_modified_date_dt, new.last_modified_date_ts,
    old.days_open IS DISTINCT FROM new.days_open
        OR old.last_modified_by_id IS DISTINCT FROM new.last_modified_by_id
        OR old.last_modified_date_dt IS DISTINCT FROM new.last_modified_date_dt
        OR old.last_modified_date_ts IS DISTINCT FROM new.last_modified_date_ts AS was_stale
FROM jobs_current old JOIN jobs_today new USING (job_id)
