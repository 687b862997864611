WITH landed(entity, id, extract_date, modified_ms, created_run, modified_run) AS (
    SELECT 'jobs', job_id, extract_date, modified_ms, created_run, modified_run FROM jobs_rows
    UNION ALL SELECT 'placements', placement_id, extract_date, modified_ms, created_run, modified_run
        FROM placements_rows
    UNION ALL SELECT 'users', user_id, extract_date, modified_ms, created_run, modified_run FROM users_rows
    UNION ALL SELECT 'contacts', contact_id, extract_date, modified_ms, created_run, modified_run FROM contacts_rows
), days AS (
    SELECT unnest(['jobs', 'placements', 'users', 'contacts']) AS entity, day::DATE AS extract_date
    FROM (SELECT unnest(generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY)) AS day FROM landed)
), counted AS (
    SELECT entity, extract_date, count(id) AS landed_rows,
        count(id) - count(DISTINCT (id, modified_ms)) FILTER (id IS NOT NULL) AS repeated_rows,
        count(id) FILTER (extract_date NOT IN (created_run, modified_run)) AS outside_window,
        count(DISTINCT id) FILTER (extract_date IN (created_run, modified_run)) AS batch_records
    FROM days LEFT JOIN landed USING (entity, extract_date)
    GROUP BY entity, extract_date
)
SELECT *, batch_records = 0 OR batch_records < median(batch_records) OVER (PARTITION BY entity) / 2 AS thin
FROM counted
