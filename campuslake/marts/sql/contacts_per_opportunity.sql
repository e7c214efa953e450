SELECT opportunity_id, count(DISTINCT contact_id) AS contact_count
FROM $source_opportunity_contacts
WHERE opportunity_id IS NOT NULL
GROUP BY opportunity_id
