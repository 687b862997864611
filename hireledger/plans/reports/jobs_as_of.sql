SELECT row_no, $jobs_listing, count(*) OVER (PARTITION BY job_id) AS valid_versions
FROM (SELECT * FROM jobs_history WHERE DATE '2024-12-31' BETWEEN effective_date AND end_date)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY effective_date DESC, row_no DESC) = 1
