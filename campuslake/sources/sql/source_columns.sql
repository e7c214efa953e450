-- Every column of the source tables, with its kind.
SELECT domain, table_name, kind, unnest(string_split(names, ' ')) AS column_name
FROM (VALUES
    ('university', 'students', 'text', 'student_id first_name last_name email country'),
    ('university', 'students', 'date', 'birth_date enrolled_at'),
    ('university', 'professors', 'number', 'professor_id'),
    ('university', 'professors', 'text', 'first_name last_name'),
    ('university', 'professors', 'date', 'hired_at'),
    ('university', 'courses', 'number', 'course_id credits professor_id'),
    ('university', 'courses', 'text', 'code name department'),
    ('university', 'semesters', 'number', 'semester_id semester_year semester_half'),
    ('university', 'semesters', 'text', 'code'),
    ('university', 'semesters', 'date', 'start_date end_date'),
    ('university', 'enrollments', 'number', 'enrollment_id course_id semester_id'),
    ('university', 'enrollments', 'text', 'student_id status'),
    ('university', 'enrollments', 'date', 'enrolled_at'),
    ('university', 'grades', 'number', 'grade_id enrollment_id score weight'),
    ('university', 'grades', 'date', 'graded_at'),
    ('billing', 'customers', 'number', 'customer_id'),
    ('billing', 'customers', 'text', 'external_ref first_name last_name email country segment'),
    ('billing', 'customers', 'date', 'created_at'),
    ('billing', 'products', 'number', 'product_id monthly_price'),
    ('billing', 'products', 'text', 'sku name category'),
    ('billing', 'products', 'flag', 'active'),
    ('billing', 'subscriptions', 'number', 'subscription_id customer_id product_id'),
    ('billing', 'subscriptions', 'text', 'status'),
    ('billing', 'subscriptions', 'date', 'start_date end_date'),
    ('billing', 'invoices', 'number', 'invoice_id customer_id total'),
    ('billing', 'invoices', 'date', 'issued_at due_at'),
    ('billing', 'invoices', 'text', 'status currency'),
    ('billing', 'invoice_items', 'number', 'invoice_item_id invoice_id product_id quantity unit_price line_total'),
    ('billing', 'payments', 'number', 'payment_id invoice_id amount'),
    ('billing', 'payments', 'date', 'paid_at'),
    ('crm', 'accounts', 'number', 'account_id annual_revenue employees'),
    ('crm', 'accounts', 'text', 'name industry country'),
    ('crm', 'accounts', 'date', 'created_at'),
    ('crm', 'contacts', 'number', 'contact_id account_id'),
    ('crm', 'contacts', 'text', 'email phone title'),
    ('crm', 'contacts', 'date', 'created_at'),
    ('crm', 'leads', 'number', 'lead_id score'),
    ('crm', 'leads', 'text', 'first_name last_name email source status'),
    ('crm', 'leads', 'date', 'created_at'),
    ('crm', 'opportunities', 'number', 'opportunity_id account_id amount'),
    ('crm', 'opportunities', 'text', 'name stage'),
    ('crm', 'opportunities', 'date', 'created_at close_date'),
    ('crm', 'opportunity_contacts', 'number', 'opportunity_id contact_id'),
    ('crm', 'activities', 'number', 'activity_id contact_id opportunity_id'),
    ('crm', 'activities', 'text', 'type subject'),
    ('crm', 'activities', 'date', 'occurred_at')
) AS declared (domain, table_name, kind, names)
