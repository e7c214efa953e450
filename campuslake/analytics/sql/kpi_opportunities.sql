SELECT count(*) AS total_opportunities,
    count(*) FILTER (is_open) AS open_opportunities,
    count(*) FILTER (stage IN ('won', 'lost')) AS closed_opportunities,
    count(*) FILTER (stage = 'won') AS won_opportunities,
    count(*) FILTER (stage = 'lost') AS lost_opportunities,
    won_opportunities / greatest(closed_opportunities, 1) AS closed_win_rate,
    avg(activity_count) AS average_activity_count,
    count(*) FILTER (activity_count = 0) AS opportunities_without_activities,
    count(*) FILTER (contact_count = 0) AS opportunities_without_contacts,
    count(*) FILTER (invalid_close_date_flag) AS invalid_close_dates
FROM $gold_crm_opportunity
