SELECT *, IF(column_name LIKE '%date%', 'possible', 'definite') AS severity
FROM (
    SELECT job_id, unnest($jobs_differences, recursive := true)
    FROM jobs_current old JOIN jobs_batch new USING (job_id)
)
