SELECT file_path, logged_at::DATE AS log_date, count(*) AS warnings, min(logged_at) AS first_at,
    max(logged_at) AS last_at
FROM parsed_lines
WHERE level IS NOT NULL AND file_path LIKE '%.log' AND file_path NOT LIKE '%/%'
    AND line LIKE '%WARNING%' AND line NOT LIKE '%Atribute%'
GROUP BY ALL
