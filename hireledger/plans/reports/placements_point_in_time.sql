SELECT placement_id, p.created_date_dt AS placed_on, job, recruiter_credit,
    j.row_no AS job_row_no, j.status AS job_status, j.owner_id AS job_owner_id, j.fee_amount AS job_fee_amount,
    u.row_no AS user_row_no, u.title AS recruiter_title, u.manager_id AS recruiter_manager_id
FROM placements_current p
LEFT JOIN jobs_history j ON job_id = job AND p.created_date_dt BETWEEN j.effective_date AND j.end_date
LEFT JOIN users_history u
    ON user_id = recruiter_credit AND p.created_date_dt BETWEEN u.effective_date AND u.end_date
QUALIFY row_number() OVER (
    PARTITION BY placement_id ORDER BY j.effective_date DESC, j.row_no DESC, u.effective_date DESC, u.row_no DESC
) = 1
