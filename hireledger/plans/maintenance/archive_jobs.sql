SELECT row_no, $jobs_listing FROM jobs_history WHERE closed_date < DATE '2020-01-01'
