WITH RECURSIVE people AS (
    SELECT contact_id, lower(trim(email, ' ')) AS mail, regexp_replace(mobile_phone, '[^0-9]', '', 'g') AS digits
    FROM contacts_source WHERE NOT is_deleted
), handles AS (
    SELECT * FROM (
        SELECT contact_id, mail AS handle FROM people WHERE mail LIKE '%@%'
        UNION ALL SELECT contact_id, digits FROM people WHERE length(digits) >= 10
    )
    QUALIFY count(*) OVER (PARTITION BY handle) <= 50
), reach(contact_id, member) AS (
    SELECT contact_id, contact_id FROM people
    UNION
    SELECT reach.contact_id, b.contact_id
    FROM reach JOIN handles a ON a.contact_id = member JOIN handles b USING (handle)
)
SELECT contact_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY contact_id
