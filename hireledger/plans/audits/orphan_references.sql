WITH pointers(link, id, found) AS (
    SELECT 'jobs.company', company, company IN (SELECT id FROM crm_companies) FROM jobs_source
    UNION ALL SELECT 'jobs.fee_tier', fee_tier, fee_tier IN (SELECT id FROM crm_fee_tiers) FROM jobs_source
    UNION ALL SELECT 'jobs.owner_id', owner_id, owner_id IN (SELECT id FROM crm_users) FROM jobs_source
    UNION ALL SELECT 'placements.job', job, job IN (SELECT id FROM crm_jobs) FROM placements_source
    UNION ALL SELECT 'placements.fee_tier', fee_tier, fee_tier IN (SELECT id FROM crm_fee_tiers)
        FROM placements_source
    UNION ALL SELECT 'placements.billing_term', billing_term, billing_term IN (SELECT id FROM crm_billing_terms)
        FROM placements_source
    UNION ALL SELECT 'contacts.company_id', company_id, company_id IN (SELECT id FROM crm_companies)
        FROM contacts_source
    UNION ALL SELECT 'users.manager_id', manager_id, manager_id IN (SELECT id FROM crm_users) FROM users_source
    UNION ALL SELECT 'submittals.job_id', job_id, job_id IN (SELECT id FROM crm_jobs) FROM all_submittals
)
SELECT link, count(pointers.link) AS child_rows, count(pointers.link) FILTER (id IS NULL) AS null_rows,
    count(id) FILTER (NOT found) AS orphan_rows, count(DISTINCT id) FILTER (NOT found) AS missing_keys
FROM unnest([
    'jobs.company', 'jobs.fee_tier', 'jobs.owner_id', 'placements.job', 'placements.fee_tier',
    'placements.billing_term', 'contacts.company_id', 'users.manager_id', 'submittals.job_id'
]) links(link)
LEFT JOIN pointers USING (link)
GROUP BY link
