WITH RECURSIVE below AS (
    SELECT user_id, user_id AS top_user_id, 0 AS depth, IF(manager_id IS NULL, 'head', 'unknown_manager') AS ending
    FROM users_source
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT id FROM crm_users)
    UNION ALL
    SELECT u.user_id, top_user_id, depth + 1, ending FROM below JOIN users_source u ON manager_id = below.user_id
)
SELECT user_id, top_user_id, depth, coalesce(ending, 'loop') AS ending
FROM users_source LEFT JOIN below USING (user_id)
