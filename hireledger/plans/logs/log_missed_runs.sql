WITH ran AS (SELECT DISTINCT file_path, logged_at::DATE AS day FROM parsed_lines WHERE message = 'Starting Script.'),
due AS (
    SELECT file_path, unnest(generate_series(min(day), $today, INTERVAL 1 DAY))::DATE AS day
    FROM ran GROUP BY file_path
), missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY file_path ORDER BY day))::INT AS stretch
    FROM due ANTI JOIN ran USING (file_path, day)
)
SELECT file_path, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM missed
GROUP BY file_path, stretch
