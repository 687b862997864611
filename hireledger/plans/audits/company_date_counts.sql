SELECT column_name, local_date, count(*) AS companies,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, local_date))::INT AS position
FROM (
    SELECT 'created_date_dt' AS column_name, created_date_dt AS local_date FROM companies_source
    UNION ALL SELECT 'last_modified_date_dt', last_modified_date_dt FROM companies_source
)
WHERE local_date IS NOT NULL
GROUP BY column_name, local_date
