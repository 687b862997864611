WITH dated AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY effective_date, row_no) AS position
    FROM users_history WHERE effective_date IS NOT NULL AND end_date IS NOT NULL
), chained AS (
    SELECT new.*, count(*) FILTER (
        old.row_no IS NULL OR len($users_differences) > 0 OR new.effective_date - old.end_date > 1
    ) OVER (PARTITION BY new.user_id ORDER BY new.position) AS chain
    FROM dated new LEFT JOIN dated old ON old.user_id = new.user_id AND old.position = new.position - 1
), compacted AS (
    SELECT * REPLACE (max(end_date) OVER members AS end_date), count(*) OVER members AS merged_versions
    FROM chained
    WINDOW members AS (PARTITION BY user_id, chain)
    QUALIFY position = min(position) OVER members
)
SELECT row_no, $users_listing, merged_versions FROM compacted
UNION ALL
SELECT row_no, $users_listing, 1 FROM users_history WHERE effective_date IS NULL OR end_date IS NULL
