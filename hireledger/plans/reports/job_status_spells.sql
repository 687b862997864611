SELECT job_id, min(day) AS first_day, max(day) AS last_day, status, count(*)::INT AS days,
    max(day) = $today - 1 AS ongoing
FROM (
    SELECT job_id, status, day, day - (row_number() OVER (PARTITION BY job_id, status ORDER BY day))::INT AS spell
    FROM jobs_days
)
GROUP BY job_id, status, spell
