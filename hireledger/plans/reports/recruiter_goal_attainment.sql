WITH monthly AS (
    SELECT recruiter_credit, date_trunc('month', billing_date)::DATE AS month, count(*) AS placements,
        coalesce(sum(recruiter_points), 0) AS points
    FROM placements_current
    WHERE NOT is_deleted AND falloff IS NOT TRUE AND recruiter_credit IS NOT NULL AND billing_date IS NOT NULL
    GROUP BY ALL
)
SELECT recruiter_credit AS user_id, month, placements, points, monthly_point_goal AS goal,
    IF(goal > 0, points / goal, NULL) AS attainment
FROM monthly
LEFT JOIN users_history u ON u.user_id = recruiter_credit AND last_day(month) BETWEEN effective_date AND end_date
QUALIFY row_number() OVER (PARTITION BY recruiter_credit, month ORDER BY effective_date DESC, row_no DESC) = 1
