SELECT p.row_no AS placement_row_no, j.row_no AS job_row_no, placement_id, job_id, p.fee_amount,
    p.is_deleted AS placement_deleted, j.company, status, closed_date
FROM placements_open p JOIN jobs_open j ON job = job_id
WHERE NOT j.is_deleted AND $retained
