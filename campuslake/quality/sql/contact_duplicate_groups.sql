WITH RECURSIVE links AS (
    SELECT contact_id AS a, min(contact_id) OVER (PARTITION BY email) AS b FROM $source_contacts WHERE email != ''
    UNION
    SELECT contact_id, min(contact_id) OVER (PARTITION BY phone) FROM $source_contacts WHERE phone != ''
), reached (origin, contact_id) AS (
    SELECT contact_id, contact_id FROM $source_contacts
    UNION
    SELECT origin, b
    FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = contact_id
    WHERE b > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT contact_id, min(origin) AS group_id FROM reached GROUP BY contact_id)
