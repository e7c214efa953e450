SELECT *, invalid_rows = 0 AS is_valid
FROM (
    SELECT 'invoices', 'issued_at', 'due_at', count(*) FROM $silver_invoices WHERE due_at < issued_at
    UNION ALL
    SELECT 'subscriptions', 'start_date', 'end_date', count(*)
    FROM $silver_subscriptions WHERE end_date < start_date
    UNION ALL
    SELECT 'opportunities', 'created_at', 'close_date', count(*)
    FROM $silver_opportunities WHERE close_date < created_at
    UNION ALL
    SELECT 'semesters', 'start_date', 'end_date', count(*) FROM $silver_semesters WHERE end_date < start_date
) AS counted (table_name, start_column, end_column, invalid_rows)
