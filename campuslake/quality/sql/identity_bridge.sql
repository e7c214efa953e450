SELECT *, enrollment_count * (customer_count - 1) AS extra_join_rows
FROM (
    SELECT external_ref AS student_id, min(customer_id) AS customer_id, count(*) AS customer_count,
        external_ref IN (SELECT s.student_id FROM students s) AS is_known_student,
        count(*) > 1 AS is_conflict,
        (SELECT count(*) FROM enrollments e WHERE e.student_id = external_ref) AS enrollment_count
    FROM customers
    WHERE external_ref IS NOT NULL
    GROUP BY external_ref
)
