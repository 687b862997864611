SELECT 'jobs' AS table_name, count(*) AS row_count, count(*) FILTER (end_date = $open_end) AS open_versions
FROM jobs_batch_merged
UNION ALL SELECT 'placements', count(*), count(*) FILTER (end_date = $open_end) FROM placements_batch_merged
UNION ALL SELECT 'users', count(*), count(*) FILTER (end_date = $open_end) FROM users_batch_merged
UNION ALL SELECT 'contacts', count(*), NULL FROM contacts_today WHERE year(epoch_ms(created_ms)) >= 2021
UNION ALL SELECT 'companies', count(*), NULL FROM companies_today WHERE NOT unreadable
UNION ALL SELECT 'submittals', count(*), NULL FROM all_submittals WHERE year(created_date) >= 2023
UNION ALL SELECT 'fee_tiers', count(*), NULL FROM crm_fee_tiers
UNION ALL SELECT 'billing_terms', count(*), NULL FROM crm_billing_terms
UNION ALL SELECT 'open_inventory', 1, NULL
UNION ALL SELECT 'count_audit', 1, NULL
UNION ALL
SELECT 'warning_digest', greatest(count(DISTINCT (file_path, line_no)), 1), NULL
FROM log_lines
WHERE file_path LIKE '%.log' AND file_path NOT LIKE '%/%'
    AND line LIKE '%WARNING%' AND line LIKE '%2025-10-28%' AND line NOT LIKE '%Atribute%'
