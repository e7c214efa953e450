SELECT count(*) AS customers,
    count(external_ref) AS customers_with_external_ref,
    count(*) FILTER (external_ref IN (SELECT student_id FROM students)) AS customer_refs_matching_students,
    (SELECT count(*) FROM students) AS students,
    (SELECT count(*) FROM students WHERE student_id IN (SELECT external_ref FROM customers))
        AS students_matching_customers
FROM customers
