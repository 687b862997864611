SELECT response_id, count(size) AS pages_received, coalesce(sum(size), 0)::BIGINT AS records_received,
    max(total_size) AS announced, coalesce(bool_or(done), false) AS has_last_page,
    coalesce(has_last_page AND records_received = announced, false) AS complete
FROM (
    SELECT response_id, max(len(records)) AS size, max(total_size) AS total_size, bool_or(done) AS done
    FROM crm_submittal_pages GROUP BY response_id, page_no
)
GROUP BY response_id
