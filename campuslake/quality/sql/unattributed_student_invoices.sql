SELECT i.*
FROM $silver_invoices i JOIN customers c USING (customer_id)
WHERE c.external_ref IS NOT NULL AND c.external_ref NOT IN (SELECT student_id FROM students)
