SELECT table_name, status, count(*) AS row_count,
    row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, status) AS ranking
FROM (
    SELECT 'enrollments' AS table_name, status FROM enrollments
    UNION ALL SELECT 'invoices', status FROM invoices
    UNION ALL SELECT 'subscriptions', status FROM subscriptions
    UNION ALL SELECT 'opportunities', stage FROM $source_opportunities
)
WHERE status IS NOT NULL
GROUP BY table_name, status
