SELECT *, IF(column_name LIKE '%date%', 'possible', 'definite') AS severity
FROM (
    SELECT placement_id, unnest($placements_differences, recursive := true)
    FROM placements_current old JOIN placements_today new USING (placement_id)
)
