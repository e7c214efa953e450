SELECT
    (SELECT count(DISTINCT student_id) FROM enrollments WHERE status = 'active') AS active_students,
    (SELECT count(*) FROM enrollments ANTI JOIN grades USING (enrollment_id)) AS ungraded_enrollments,
    avg(amount) AS average_opportunity_amount,
    avg(coalesce(contacts, 0)) AS average_contact_count
FROM $source_opportunities
LEFT JOIN (
    SELECT opportunity_id, count(DISTINCT contact_id) AS contacts FROM $source_opportunity_contacts GROUP BY ALL
) USING (opportunity_id)
