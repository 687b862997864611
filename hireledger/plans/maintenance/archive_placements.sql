SELECT row_no, $placements_listing
FROM placements_history
WHERE job IN (SELECT job_id FROM jobs_history WHERE closed_date < DATE '2020-01-01')
