WITH days(day) AS (VALUES ($today), ($today + 1))
SELECT day AS effective_date, count(*) FILTER ($in_inventory) AS open_inventory
FROM (
    SELECT * FROM days LEFT JOIN jobs_rows ON extract_date <= day
    QUALIFY row_number() OVER (PARTITION BY day, job_id ORDER BY modified_ms DESC, extract_date DESC) = 1
)
GROUP BY day
