WITH stored AS (
    SELECT 'wh_jobs' AS table_name, job_id AS id, to_json(wh_jobs) AS cells FROM wh_jobs
    UNION ALL SELECT 'wh_placements', placement_id, to_json(wh_placements) FROM wh_placements
    UNION ALL SELECT 'wh_users', user_id, to_json(wh_users) FROM wh_users
), measured AS (
    SELECT table_name, id, json_extract(cells, '$$.*') AS cell_list,
        len([c FOR c IN cell_list IF c IS NULL OR json_type(c) = 'NULL']) AS nulls,
        [length(c ->> '$$') FOR c IN cell_list IF json_type(c) = 'VARCHAR'] AS lengths
    FROM stored
)
SELECT table_name, $today AS stamp, count(id) AS row_count, count(DISTINCT id) AS key_count,
    coalesce(sum(nulls), 0)::BIGINT AS null_cells,
    coalesce(sum(len([n FOR n IN lengths IF n = 0])), 0)::BIGINT AS empty_cells,
    coalesce(sum(list_sum(lengths)), 0)::BIGINT AS text_length
FROM (VALUES ('wh_jobs'), ('wh_placements'), ('wh_users')) names(table_name)
LEFT JOIN measured USING (table_name)
GROUP BY table_name
