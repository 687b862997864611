SELECT job_id, min(day) AS first_day, max(day) AS last_day, owner_id, manager_id, active AS owner_active
FROM (
    SELECT job_id, j.day, owner_id, manager_id, active,
        j.day - (row_number() OVER (PARTITION BY job_id, owner_id, manager_id, active ORDER BY j.day))::INT AS spell
    FROM jobs_days j LEFT JOIN users_days u ON user_id = owner_id AND u.day = j.day
)
GROUP BY job_id, owner_id, manager_id, active, spell
