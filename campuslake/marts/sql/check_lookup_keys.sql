SELECT table_name, column_name, cardinality, marts, count(value) AS row_count,
    count(value) - count(DISTINCT value) AS duplicated_rows, duplicated_rows = 0 AS is_valid
FROM (VALUES
    ('courses', 'course_id', 'many_to_one', 'academic_performance, student_360'),
    ('professors', 'professor_id', 'many_to_one', 'academic_performance'),
    ('semesters', 'semester_id', 'many_to_one', 'academic_performance'),
    ('customers', 'external_ref', 'many_to_one', 'academic_performance, student_360'),
    ('customers', 'customer_id', 'many_to_one', 'invoice_financial, product_sales, subscription_portfolio, student_360'),
    ('invoices', 'invoice_id', 'many_to_one', 'product_sales'),
    ('products', 'product_id', 'many_to_one', 'product_sales, subscription_portfolio, student_360'),
    ('accounts', 'account_id', 'many_to_one', 'crm_opportunity'),
    ('enrollments', 'enrollment_id', 'one_to_one', 'academic_performance'),
    ('invoices', 'invoice_id', 'one_to_one', 'invoice_financial'),
    ('opportunities', 'opportunity_id', 'one_to_one', 'crm_opportunity'),
    ('students', 'student_id', 'one_to_one', 'student_360')
) AS lookups (table_name, column_name, cardinality, marts)
LEFT JOIN $source_cells USING (table_name, column_name)
GROUP BY table_name, column_name, cardinality, marts
