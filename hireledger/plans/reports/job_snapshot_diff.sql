SELECT job_id,
    CASE WHEN old.row_no IS NULL THEN 'added' WHEN new.row_no IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    old.status AS old_status, new.status AS new_status,
    IF(change_type = 'changed', array_to_string([cell.column_name FOR cell IN $jobs_differences], ','), NULL)
        AS changed_columns
FROM (SELECT * FROM jobs_days WHERE day = DATE '2024-12-31') old
FULL JOIN (SELECT * FROM jobs_days WHERE day = DATE '2025-06-30') new USING (job_id)
WHERE changed_columns IS DISTINCT FROM ''
