WITH landed(entity, record_id, extract_date, modified_ms, created_run, modified_run) AS (
    SELECT 'jobs', job_id, extract_date, modified_ms, created_run, modified_run FROM jobs_rows
    UNION ALL SELECT 'placements', placement_id, extract_date, modified_ms, created_run, modified_run
        FROM placements_rows
    UNION ALL SELECT 'users', user_id, extract_date, modified_ms, created_run, modified_run FROM users_rows
)
SELECT entity, record_id, modified_run AS due_on, min(extract_date) AS landed_on, (landed_on - due_on)::INT AS days_late
FROM (SELECT * FROM landed QUALIFY modified_ms = max(modified_ms) OVER (PARTITION BY entity, record_id))
GROUP BY entity, record_id, modified_run
HAVING landed_on > $today AND NOT bool_or(extract_date IN (created_run, modified_run))
