SELECT opportunity_id, count(*) AS activity_count,
    count(*) FILTER (type = 'call') AS call_activity_count,
    count(*) FILTER (type = 'demo') AS demo_activity_count,
    count(*) FILTER (type = 'email') AS email_activity_count,
    count(*) FILTER (type = 'meeting') AS meeting_activity_count,
    count(*) FILTER (type = 'note') AS note_activity_count,
    min(occurred_at) AS first_activity_at, max(occurred_at) AS last_activity_at
FROM $silver_activities
WHERE opportunity_id IS NOT NULL
GROUP BY opportunity_id
