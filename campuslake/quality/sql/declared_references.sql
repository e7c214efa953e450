SELECT *, child_table = 'activities' AS allow_nulls
FROM (VALUES
    ('invoices', 'customer_id', 'customers'),
    ('subscriptions', 'customer_id', 'customers'),
    ('invoice_items', 'invoice_id', 'invoices'),
    ('payments', 'invoice_id', 'invoices'),
    ('invoice_items', 'product_id', 'products'),
    ('subscriptions', 'product_id', 'products'),
    ('contacts', 'account_id', 'accounts'),
    ('opportunities', 'account_id', 'accounts'),
    ('activities', 'contact_id', 'contacts'),
    ('activities', 'opportunity_id', 'opportunities'),
    ('opportunity_contacts', 'contact_id', 'contacts'),
    ('opportunity_contacts', 'opportunity_id', 'opportunities'),
    ('courses', 'professor_id', 'professors'),
    ('enrollments', 'student_id', 'students'),
    ('enrollments', 'course_id', 'courses'),
    ('enrollments', 'semester_id', 'semesters'),
    ('grades', 'enrollment_id', 'enrollments')
) AS declared (child_table, child_column, parent_table)
