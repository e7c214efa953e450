SELECT * FROM $silver_students s WHERE NOT EXISTS (SELECT 1 FROM customers WHERE external_ref = s.student_id)
