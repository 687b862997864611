WITH stored AS (
    SELECT 'jobs' AS entity, job_id AS record_id, row_no, effective_date, end_date FROM jobs_history
    UNION ALL SELECT 'placements', placement_id, row_no, effective_date, end_date FROM placements_history
    UNION ALL SELECT 'users', user_id, row_no, effective_date, end_date FROM users_history
), compared AS (
    SELECT *, end_date >= effective_date AS sound, max(end_date) FILTER (end_date >= effective_date) OVER (
        PARTITION BY entity, record_id ORDER BY effective_date, row_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM stored
)
SELECT entity, record_id, count(*) AS versions, count(*) FILTER (end_date = $open_end) AS open_versions,
    count(*) FILTER (sound IS NULL) AS undated, count(*) FILTER (NOT sound) AS reversed,
    count(*) FILTER (sound AND effective_date <= reach) AS overlapping,
    count(*) FILTER (sound AND effective_date > reach + 1) AS gaps
FROM compared
GROUP BY entity, record_id
HAVING open_versions != 1 OR undated + reversed + overlapping + gaps > 0
