WITH kept AS (
    SELECT * FROM placements_history WHERE effective_date IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY placement_id, effective_date)
), rebuilt AS (
    SELECT *, coalesce(
        lead(effective_date) OVER (PARTITION BY placement_id ORDER BY effective_date) - 1,
        IF(end_date >= effective_date, end_date, $open_end)) AS new_end
    FROM kept
)
SELECT row_no, placement_id, effective_date, new_end::VARCHAR AS end_date,
    new_end IS DISTINCT FROM rebuilt.end_date AS corrected
FROM rebuilt
