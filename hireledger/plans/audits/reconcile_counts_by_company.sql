SELECT company, count(*) FILTER (side = 'source') AS source_count,
    count(*) FILTER (side = 'warehouse') AS warehouse_count,
    IF(source_count = warehouse_count, 'Equal', 'Un-Equal') AS status,
    CASE sign(source_count - warehouse_count) WHEN 1 THEN 'source' WHEN -1 THEN 'warehouse' END AS larger_side,
    abs(source_count - warehouse_count) AS gap
FROM (
    SELECT 'source' AS side, company, is_deleted, closed_date FROM jobs_today
    UNION ALL SELECT 'warehouse', company, is_deleted, closed_date FROM jobs_open
)
WHERE NOT is_deleted AND $retained
GROUP BY company
