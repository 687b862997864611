WITH RECURSIVE team(head, member) AS (
    SELECT user_id, user_id FROM users_today
    UNION SELECT head, user_id FROM team JOIN users_today ON manager_id = member
)
SELECT head AS user_id, count(DISTINCT member) AS team_size,
    count(job_id) FILTER (member = head) AS own_open_jobs, count(job_id) AS team_open_jobs
FROM team LEFT JOIN (SELECT * FROM jobs_today WHERE $in_inventory) ON owner_id = member
GROUP BY head
