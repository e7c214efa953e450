SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY value NULLS LAST) AS sort_order,
    value AS category_value, count(*) AS row_count
FROM $source_cells
WHERE table_name || '.' || column_name IN (
    'customers.segment', 'customers.country', 'products.category', 'subscriptions.status', 'invoices.status',
    'invoices.currency', 'enrollments.status', 'courses.department', 'accounts.industry', 'leads.source',
    'leads.status', 'opportunities.stage', 'activities.type'
)
GROUP BY table_name, column_name, value
