-- sound_ holds a table's distinct rows that are valid in themselves, kept_ those that also have their parents.
WITH unreadable AS (
    SELECT DISTINCT k.table_name, k.value AS key
    FROM $source_cells d
    JOIN $source_columns USING (table_name, column_name)
    JOIN $check_primary_keys USING (table_name)
    JOIN $source_cells k ON k.table_name = d.table_name AND k.row_no = d.row_no AND k.column_name = key_columns
    WHERE kind = 'date' AND d.value IS NOT NULL AND $date(d.value) IS NULL
), kept_students AS (
    SELECT * FROM students WHERE ('students', student_id) NOT IN (FROM unreadable)
), kept_professors AS (
    SELECT * FROM $source_professors WHERE ('professors', professor_id::VARCHAR) NOT IN (FROM unreadable)
), sound_courses AS (
    SELECT * FROM $source_courses WHERE credits >= 1
), kept_courses AS (
    SELECT * FROM sound_courses SEMI JOIN kept_professors USING (professor_id)
), kept_semesters AS (
    SELECT * FROM $silver_semesters
    WHERE ('semesters', semester_id::VARCHAR) NOT IN (FROM unreadable) AND (end_date < start_date) IS NOT TRUE
), sound_enrollments AS (
    SELECT * FROM enrollments
    WHERE ('enrollments', enrollment_id::VARCHAR) NOT IN (FROM unreadable)
        AND (status IN ('active', 'completed', 'dropped', 'failed')) IS NOT FALSE
), kept_enrollments AS (
    SELECT * FROM sound_enrollments SEMI JOIN kept_students USING (student_id)
    SEMI JOIN kept_courses USING (course_id) SEMI JOIN kept_semesters USING (semester_id)
), sound_grades AS (
    SELECT DISTINCT * FROM grades
    WHERE ('grades', grade_id::VARCHAR) NOT IN (FROM unreadable)
        AND score BETWEEN 0 AND 100 AND weight BETWEEN 0 AND 1
), kept_grades AS (
    SELECT * FROM sound_grades SEMI JOIN kept_enrollments USING (enrollment_id)
), kept_customers AS (
    SELECT * FROM customers WHERE ('customers', customer_id::VARCHAR) NOT IN (FROM unreadable)
), kept_products AS (
    SELECT * FROM products WHERE monthly_price >= 0
), sound_subscriptions AS (
    SELECT * FROM $silver_subscriptions
    WHERE ('subscriptions', subscription_id::VARCHAR) NOT IN (FROM unreadable)
        AND (end_date < start_date) IS NOT TRUE AND (status IN ('active', 'cancelled', 'paused')) IS NOT FALSE
), kept_subscriptions AS (
    SELECT * FROM sound_subscriptions
    SEMI JOIN kept_customers USING (customer_id) SEMI JOIN kept_products USING (product_id)
), sound_invoices AS (
    SELECT * FROM $silver_invoices
    WHERE ('invoices', invoice_id::VARCHAR) NOT IN (FROM unreadable)
        AND (due_at < issued_at) IS NOT TRUE AND total >= 0
        AND (status IN ('paid', 'pending', 'overdue')) IS NOT FALSE
        AND (currency IN ('ARS', 'BRL', 'CLP', 'COP', 'EUR', 'MXN', 'PEN', 'USD')) IS NOT FALSE
), kept_invoices AS (
    SELECT * FROM sound_invoices SEMI JOIN kept_customers USING (customer_id)
), sound_invoice_items AS (
    SELECT DISTINCT * FROM invoice_items
    WHERE quantity >= 1 AND unit_price >= 0 AND line_total >= 0
        AND abs(line_total - quantity * unit_price) <= 0.01
), kept_invoice_items AS (
    SELECT * FROM sound_invoice_items
    SEMI JOIN kept_invoices USING (invoice_id) SEMI JOIN kept_products USING (product_id)
), sound_payments AS (
    SELECT DISTINCT * FROM payments
    WHERE ('payments', payment_id::VARCHAR) NOT IN (FROM unreadable) AND amount >= 0
), kept_payments AS (
    SELECT * FROM sound_payments SEMI JOIN kept_invoices USING (invoice_id)
), kept_accounts AS (
    SELECT * FROM $source_accounts
    WHERE ('accounts', account_id::VARCHAR) NOT IN (FROM unreadable) AND annual_revenue >= 0 AND employees >= 1
), sound_contacts AS (
    SELECT * FROM $source_contacts WHERE ('contacts', contact_id::VARCHAR) NOT IN (FROM unreadable)
), kept_contacts AS (
    SELECT * FROM sound_contacts SEMI JOIN kept_accounts USING (account_id)
), kept_leads AS (
    SELECT * FROM $source_leads
    WHERE ('leads', lead_id::VARCHAR) NOT IN (FROM unreadable) AND score BETWEEN 0 AND 100
), sound_opportunities AS (
    SELECT * FROM $silver_opportunities
    WHERE ('opportunities', opportunity_id::VARCHAR) NOT IN (FROM unreadable)
        AND (close_date < created_at) IS NOT TRUE AND amount >= 0
        AND (stage IN ('prospect', 'qualification', 'proposal', 'negotiation', 'won', 'lost')) IS NOT FALSE
), kept_opportunities AS (
    SELECT * FROM sound_opportunities SEMI JOIN kept_accounts USING (account_id)
), sound_pairs AS (
    SELECT DISTINCT * FROM $source_opportunity_contacts
    WHERE opportunity_id IS NOT NULL AND contact_id IS NOT NULL
), kept_pairs AS (
    SELECT * FROM sound_pairs
    SEMI JOIN kept_opportunities USING (opportunity_id) SEMI JOIN kept_contacts USING (contact_id)
), sound_activities AS (
    SELECT DISTINCT * FROM activities WHERE ('activities', activity_id::VARCHAR) NOT IN (FROM unreadable)
), kept_activities AS (
    SELECT * FROM sound_activities
    WHERE (contact_id IS NULL OR contact_id IN (SELECT contact_id FROM kept_contacts))
        AND (opportunity_id IS NULL OR opportunity_id IN (SELECT opportunity_id FROM kept_opportunities))
), counted (table_name, sound_rows, kept_rows) AS (
    SELECT 'students', count(*), count(*) FROM kept_students
    UNION ALL SELECT 'professors', count(*), count(*) FROM kept_professors
    UNION ALL SELECT 'semesters', count(*), count(*) FROM kept_semesters
    UNION ALL SELECT 'customers', count(*), count(*) FROM kept_customers
    UNION ALL SELECT 'products', count(*), count(*) FROM kept_products
    UNION ALL SELECT 'accounts', count(*), count(*) FROM kept_accounts
    UNION ALL SELECT 'leads', count(*), count(*) FROM kept_leads
    UNION ALL SELECT 'courses', (SELECT count(*) FROM sound_courses), count(*) FROM kept_courses
    UNION ALL SELECT 'enrollments', (SELECT count(*) FROM sound_enrollments), count(*) FROM kept_enrollments
    UNION ALL SELECT 'grades', (SELECT count(*) FROM sound_grades), count(*) FROM kept_grades
    UNION ALL SELECT 'subscriptions', (SELECT count(*) FROM sound_subscriptions), count(*) FROM kept_subscriptions
    UNION ALL SELECT 'invoices', (SELECT count(*) FROM sound_invoices), count(*) FROM kept_invoices
    UNION ALL SELECT 'invoice_items', (SELECT count(*) FROM sound_invoice_items), count(*) FROM kept_invoice_items
    UNION ALL SELECT 'payments', (SELECT count(*) FROM sound_payments), count(*) FROM kept_payments
    UNION ALL SELECT 'contacts', (SELECT count(*) FROM sound_contacts), count(*) FROM kept_contacts
    UNION ALL SELECT 'opportunities', (SELECT count(*) FROM sound_opportunities), count(*) FROM kept_opportunities
    UNION ALL SELECT 'opportunity_contacts', (SELECT count(*) FROM sound_pairs), count(*) FROM kept_pairs
    UNION ALL SELECT 'activities', (SELECT count(*) FROM sound_activities), count(*) FROM kept_activities
)
SELECT table_name, row_count AS source_rows, duplicate_rows AS repeat_rows,
    row_count - duplicate_rows - sound_rows AS invalid_rows, sound_rows - kept_rows AS orphan_rows, kept_rows
FROM counted JOIN $profile_dataset USING (table_name)
