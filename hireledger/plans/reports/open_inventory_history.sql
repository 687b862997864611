WITH counted AS (SELECT job_id, day FROM jobs_days WHERE $in_inventory),
days AS (SELECT unnest(generate_series(DATE '2023-03-06', $today - 1, INTERVAL 1 DAY))::DATE AS day),
moves AS (
    SELECT day, today.job_id AS is_in, yesterday.job_id AS was_in
    FROM counted today FULL JOIN (SELECT job_id, day + 1 AS day FROM counted) yesterday USING (job_id, day)
)
SELECT day AS effective_date, count(is_in) AS open_inventory,
    count(is_in) FILTER (was_in IS NULL) AS entered, count(was_in) FILTER (is_in IS NULL) AS exited
FROM days LEFT JOIN moves USING (day)
GROUP BY day
