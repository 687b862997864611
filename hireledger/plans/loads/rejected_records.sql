WITH refused(entity, record_id, run_date, unreadable_value, later_start) AS (
    SELECT DISTINCT 'jobs', job_id, day, CASE
            WHEN open_date IS NULL AND trim(open_date__c, ' ') != '' THEN 'open_date: ' || open_date__c
            WHEN unreadable THEN 'targeted_billing_date: ' || targeted_billing_date__c END,
        (SELECT max(effective_date) FROM jobs_open o WHERE o.job_id = b.job_id)
    FROM jobs_batches_checked b
    JOIN crm_jobs raw ON id = job_id AND raw.extract_date = day AND lastmodifieddate = modified_ms
    WHERE rejected
    UNION ALL
    SELECT 'placements', placement_id, day, NULL,
        (SELECT max(effective_date) FROM placements_open o WHERE o.placement_id = b.placement_id)
    FROM placements_batches_checked b
    WHERE rejected
    UNION ALL
    SELECT DISTINCT 'users', user_id, day, IF(unreadable, 'last_viewed_date: ' || lastvieweddate, NULL),
        (SELECT max(effective_date) FROM users_open o WHERE o.user_id = b.user_id)
    FROM users_batches_checked b
    JOIN crm_users raw ON id = user_id AND raw.extract_date = day AND lastmodifieddate = modified_ms
    WHERE rejected
)
SELECT entity, record_id, run_date,
    coalesce('unreadable ' || unreadable_value, 'an open version starts later, on ' || later_start) AS reject_reason
FROM refused
