WITH job_states AS (
    SELECT DATE '0001-01-01' AS since, * FROM jobs_current
    UNION ALL BY NAME SELECT effective_date AS since, * FROM jobs_batches_added
), placement_states AS (
    SELECT DATE '0001-01-01' AS since, * FROM placements_current
    UNION ALL BY NAME SELECT effective_date AS since, * FROM placements_batches_added
)
SELECT *, IF(column_name LIKE '%date%', 'possible', 'definite') AS severity
FROM (
    SELECT 'jobs' AS entity, new.job_id AS record_id, new.since AS run_date,
        unnest($jobs_differences, recursive := true)
    FROM job_states new ASOF JOIN job_states old ON new.job_id = old.job_id AND new.since > old.since
    UNION ALL
    SELECT 'placements', new.placement_id, new.since, unnest($placements_differences, recursive := true)
    FROM placement_states new
    ASOF JOIN placement_states old ON new.placement_id = old.placement_id AND new.since > old.since
)
