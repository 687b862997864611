SELECT *
FROM (
    SELECT 'jobs' AS entity, row_no, job_id AS record_id, job_id FROM jobs_history
    UNION ALL SELECT 'placements', row_no, placement_id, job FROM placements_history
)
ANTI JOIN (SELECT job_id FROM jobs_current WHERE is_deleted) USING (job_id)
