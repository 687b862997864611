WITH live_jobs AS (SELECT * FROM jobs_open WHERE NOT is_deleted AND $retained),
live_contacts AS (SELECT * FROM contacts_today WHERE NOT is_deleted AND year(created_date_dt) >= 2021),
recent AS (SELECT * FROM all_submittals WHERE year(created_date) >= 2023),
counts AS (
    SELECT (SELECT count(*) FROM jobs_today WHERE NOT is_deleted AND $retained) AS source_job_count,
        (SELECT count(*) FROM live_jobs) AS warehouse_job_count,
        (SELECT count(*) FROM placements_today p LEFT JOIN jobs_today ON job = job_id
            WHERE NOT p.is_deleted AND $retained) AS source_placement_count,
        (SELECT count(*) FROM placements_open JOIN live_jobs ON job = job_id) AS warehouse_placement_count,
        (SELECT count(DISTINCT id) FROM recent) AS source_submittal_count,
        (SELECT count(*) FROM recent) AS warehouse_submittal_count,
        (SELECT count(*) FROM live_contacts) AS source_contact_count,
        (SELECT count(*) FROM live_contacts WHERE year(epoch_ms(created_ms)) >= 2021) AS warehouse_contact_count
)
SELECT $today AS effective_date,
    source_job_count, warehouse_job_count,
    IF(source_job_count = warehouse_job_count, 'Equal', 'Un-Equal') AS job_check,
    source_placement_count, warehouse_placement_count,
    IF(source_placement_count = warehouse_placement_count, 'Equal', 'Un-Equal') AS placement_check,
    source_submittal_count, warehouse_submittal_count,
    IF(source_submittal_count = warehouse_submittal_count, 'Equal', 'Un-Equal') AS submittal_check,
    source_contact_count, warehouse_contact_count,
    IF(source_contact_count = warehouse_contact_count, 'Equal', 'Un-Equal') AS contact_check
FROM counts
