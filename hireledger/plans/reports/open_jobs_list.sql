SELECT job_id, name, company_name, status, record_type_name, created_date_ts, open_date,
    ($today - open_date)::INT AS age_days
FROM jobs_today
WHERE $in_inventory
