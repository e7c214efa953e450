SELECT table_name, column_name, lower_bound::BIGINT AS lower_bound, upper_bound::BIGINT AS upper_bound
FROM (VALUES
    ('invoice_items', 'unit_price', 0, NULL),
    ('invoice_items', 'line_total', 0, NULL),
    ('invoices', 'total', 0, NULL),
    ('payments', 'amount', 0, NULL),
    ('products', 'monthly_price', 0, NULL),
    ('accounts', 'annual_revenue', 0, NULL),
    ('opportunities', 'amount', 0, NULL),
    ('invoice_items', 'quantity', 1, NULL),
    ('accounts', 'employees', 1, NULL),
    ('courses', 'credits', 1, NULL),
    ('leads', 'score', 0, 100),
    ('grades', 'score', 0, 100),
    ('grades', 'weight', 0, 1)
) AS declared (table_name, column_name, lower_bound, upper_bound)
