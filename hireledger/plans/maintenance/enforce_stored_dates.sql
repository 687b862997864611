WITH stored AS (
    SELECT 'jobs' AS entity, job_id AS id, row_no, effective_date, end_date FROM jobs_history
    UNION ALL SELECT 'placements', placement_id, row_no, effective_date, end_date FROM placements_history
    UNION ALL SELECT 'users', user_id, row_no, effective_date, end_date FROM users_history
), checked AS (
    SELECT *,
        effective_date IS NOT NULL AND row_no = max(row_no) OVER (PARTITION BY entity, id, effective_date) AS kept,
        end_date IS NULL OR end_date < effective_date OR EXISTS (
            FROM stored later
            WHERE later.entity = s.entity AND later.id = s.id
                AND later.effective_date > s.effective_date AND later.effective_date <= s.end_date) AS unsound
    FROM stored s
)
SELECT entity, count(*) FILTER (kept) AS versions, count(*) FILTER (kept AND unsound) AS corrected,
    count(*) FILTER (NOT kept) AS set_aside
FROM (VALUES ('jobs'), ('placements'), ('users')) entities(entity) LEFT JOIN checked USING (entity)
GROUP BY entity
