SELECT *, floor((epoch(end_at) - epoch(start_at)) / 86400)::BIGINT AS difference_days
FROM (
    SELECT 'invoices', invoice_id, $date(issued_at), $date(due_at) FROM invoices
    UNION ALL
    SELECT 'subscriptions', subscription_id, $date(start_date), $date(end_date) FROM subscriptions
    UNION ALL
    SELECT 'opportunities', opportunity_id, $date(created_at), $date(close_date) FROM $source_opportunities
    UNION ALL
    SELECT 'semesters', semester_id, $date(start_date), $date(end_date) FROM $source_semesters
) AS ranges (table_name, record_id, start_at, end_at)
WHERE end_at < start_at
