SELECT run_date, count(*) AS saves, count(DISTINCT placement_id) AS placements,
    count(*) FILTER (landed > run_date AND landed > $today) AS late_saves
FROM (
    SELECT placement_id, modified_ms, modified_run AS run_date, min(extract_date) AS landed
    FROM placements_rows GROUP BY ALL
)
GROUP BY run_date
