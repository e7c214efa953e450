SELECT e.enrollment_id, e.student_id,
    (SELECT min(customer_id) FROM customers WHERE external_ref = e.student_id) AS customer_id,
    e.course_id, c.code AS course_code, c.name AS course_name, c.department, c.credits,
    c.professor_id, p.first_name || ' ' || p.last_name AS professor_name,
    e.semester_id, s.code AS semester_code, s.semester_year, s.semester_half,
    e.enrolled_at, e.status AS enrollment_status,
    coalesce(g.assessments, 0) AS assessment_count,
    g.weights AS weight_sum,
    (g.points * 100000000)::HUGEINT / nullif((g.weights * 100000000)::HUGEINT, 0) AS normalized_grade,
    g.assessments IS NOT NULL AS has_grades,
    coalesce(g.weights NOT BETWEEN 0.99 AND 1.01, false) AS has_invalid_weight_sum
FROM $silver_enrollments e
LEFT JOIN $source_courses c ON c.course_id = e.course_id
LEFT JOIN $source_professors p ON p.professor_id = c.professor_id
LEFT JOIN $source_semesters s ON s.semester_id = e.semester_id
LEFT JOIN (
    SELECT enrollment_id, count(*) AS assessments, coalesce(sum(weight), 0) AS weights,
        coalesce(sum(score * weight), 0) AS points
    FROM grades
    GROUP BY enrollment_id
) g ON g.enrollment_id = e.enrollment_id
