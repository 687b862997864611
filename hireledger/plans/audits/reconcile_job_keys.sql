SELECT job_id, finding, open_versions, IF(finding = 'stale', differing, NULL)::INT AS differing_columns
FROM (
    SELECT ids.job_id, (SELECT count(*) FROM jobs_open o WHERE o.job_id = ids.job_id) AS open_versions,
        len($jobs_differences) AS differing, new.job_id IS NOT NULL AS in_source,
        ids.job_id IN (SELECT job_id FROM wh_jobs) AS stored
    FROM (SELECT job_id FROM jobs_today UNION SELECT job_id FROM wh_jobs) ids
    LEFT JOIN jobs_today new ON new.job_id = ids.job_id
    LEFT JOIN jobs_current old ON old.job_id = ids.job_id
), LATERAL (
    SELECT CASE WHEN NOT in_source THEN IF(open_versions > 0, 'not_in_source', NULL)
        WHEN NOT stored THEN 'never_stored'
        WHEN open_versions = 0 THEN 'no_open_version'
        WHEN open_versions > 1 THEN 'several_open'
        WHEN differing > 0 THEN 'stale' END AS finding
)
WHERE finding IS NOT NULL
