WITH verdicts AS (
    SELECT 'jobs' AS entity, change_type, open_versions FROM jobs_batch_verdicts
    UNION ALL SELECT 'placements', change_type, open_versions FROM placements_batch_verdicts
    UNION ALL SELECT 'users', change_type, open_versions FROM users_batch_verdicts
)
SELECT entity, count(change_type) AS batch_keys,
    count(*) FILTER (change_type = 'rejected') AS rejected_keys,
    count(*) FILTER (change_type = 'new') AS new_keys,
    count(*) FILTER (change_type = 'unchanged') AS unchanged_keys,
    count(*) FILTER (change_type = 'changed') AS changed_keys,
    coalesce(sum(open_versions) FILTER (change_type = 'changed'), 0)::BIGINT AS closed_rows,
    new_keys + changed_keys AS appended_rows
FROM (VALUES ('jobs'), ('placements'), ('users')) entities(entity) LEFT JOIN verdicts USING (entity)
GROUP BY entity
