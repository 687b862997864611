SELECT row_no, $jobs_listing, unreadable_cells
FROM jobs_history
JOIN (
    SELECT row_no, (count(*) FILTER (class = 'unreadable'))::INT AS unreadable_cells FROM jobs_cells GROUP BY row_no
) USING (row_no)
