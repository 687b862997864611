SELECT j.job_id, count(DISTINCT s.id) AS submittals, count(DISTINCT candidate) AS candidates,
    count(DISTINCT s.id) FILTER (stage IN ('Interview', 'Offer', 'Placed')) AS interviewed,
    count(DISTINCT s.id) FILTER (stage IN ('Offer', 'Placed')) AS offered,
    min(s.created_date) AS first_submittal_date,
    (SELECT count(*) FROM placements_today p WHERE job = j.job_id AND NOT p.is_deleted) AS placements
FROM jobs_today j LEFT JOIN all_submittals s ON s.job_id = j.job_id
GROUP BY j.job_id
