SELECT r.table_name, r.column_name, count(value) AS invalid_rows,
    coalesce(list(DISTINCT value ORDER BY value) FILTER (value IS NOT NULL), []) AS invalid_values,
    invalid_rows = 0 AS is_valid
FROM (VALUES
    ('invoices', 'status', ['paid', 'pending', 'overdue']),
    ('invoices', 'currency', ['ARS', 'BRL', 'CLP', 'COP', 'EUR', 'MXN', 'PEN', 'USD']),
    ('subscriptions', 'status', ['active', 'cancelled', 'paused']),
    ('opportunities', 'stage', ['prospect', 'qualification', 'proposal', 'negotiation', 'won', 'lost']),
    ('enrollments', 'status', ['active', 'completed', 'dropped', 'failed'])
) AS r (table_name, column_name, allowed)
LEFT JOIN $source_cells c
    ON c.table_name = r.table_name AND c.column_name = r.column_name AND NOT list_contains(allowed, value)
GROUP BY r.table_name, r.column_name
