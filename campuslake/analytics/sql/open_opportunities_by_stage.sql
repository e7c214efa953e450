SELECT stage, count(*) AS opportunities, coalesce(sum(amount), 0) AS open_amount,
    avg(amount) AS average_amount, avg(activity_count) AS average_activity_count,
    avg(contact_count) AS average_contact_count
FROM $gold_crm_opportunity
WHERE stage IS NULL OR stage NOT IN ('won', 'lost')
GROUP BY stage
