WITH touches AS (
    SELECT job_id, created_run AS run_date, epoch_ms(created_ms) AS instant, true AS created FROM jobs_rows
    UNION ALL SELECT job_id, modified_run, epoch_ms(modified_ms), false FROM jobs_rows
)
SELECT run_date, run_date - INTERVAL 19 HOUR AS window_start_utc,
    timezone('America/New_York', timezone('UTC', window_start_utc)) AS window_start_local,
    strftime(run_date, '%m_%d_%Y') AS file_label,
    count(DISTINCT job_id) FILTER (created) AS created_jobs,
    count(DISTINCT job_id) FILTER (NOT created) AS modified_jobs,
    count(DISTINCT job_id) AS touched_jobs,
    count(DISTINCT job_id) FILTER (instant = run_date - INTERVAL 19 HOUR) AS on_cut_jobs
FROM touches
GROUP BY run_date
