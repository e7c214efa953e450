SELECT o.opportunity_id, o.name AS opportunity_name, o.account_id, a.name AS account_name, a.industry,
    a.country AS account_country, a.annual_revenue AS account_annual_revenue,
    a.employees AS account_employees, o.stage, o.amount, o.created_at, o.close_date,
    coalesce(t.n, 0) AS activity_count,
    coalesce(t.calls, 0) AS call_activity_count,
    coalesce(t.demos, 0) AS demo_activity_count,
    coalesce(t.emails, 0) AS email_activity_count,
    coalesce(t.meetings, 0) AS meeting_activity_count,
    coalesce(t.notes, 0) AS note_activity_count,
    t.first_activity_at, t.last_activity_at, t.n IS NOT NULL AS has_activities,
    coalesce(c.n, 0) AS contact_count, contact_count > 0 AS has_contacts,
    (o.stage IN ('won', 'lost')) IS NOT TRUE AS is_open,
    (o.stage IN ('won', 'lost')) IS TRUE AS is_closed,
    (o.stage = 'won') IS TRUE AS is_won,
    (o.stage = 'lost') IS TRUE AS is_lost,
    NOT o.close_date_quality_valid AS invalid_close_date_flag
FROM $silver_opportunities o
LEFT JOIN $source_accounts a ON a.account_id = o.account_id
LEFT JOIN (
    SELECT opportunity_id, count(*) AS n,
        count(*) FILTER (type = 'call') AS calls,
        count(*) FILTER (type = 'demo') AS demos,
        count(*) FILTER (type = 'email') AS emails,
        count(*) FILTER (type = 'meeting') AS meetings,
        count(*) FILTER (type = 'note') AS notes,
        min(occurred_at) AS first_activity_at, max(occurred_at) AS last_activity_at
    FROM $silver_activities
    GROUP BY opportunity_id
) t ON t.opportunity_id = o.opportunity_id
LEFT JOIN (
    SELECT opportunity_id, count(DISTINCT contact_id) AS n FROM $source_opportunity_contacts GROUP BY 1
) c ON c.opportunity_id = o.opportunity_id
