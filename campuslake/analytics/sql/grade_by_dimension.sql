SELECT dimension, member_key, count(*) AS enrollments,
    count(*) FILTER (assessment_count = 0) AS ungraded_enrollments,
    count(DISTINCT student_id) FILTER (enrollment_status = 'active') AS active_students,
    avg(normalized_grade) AS average_grade
FROM (
    SELECT 'course' AS dimension, course_id::VARCHAR AS member_key, * FROM $gold_academic_performance
    UNION ALL SELECT 'department', department, * FROM $gold_academic_performance
    UNION ALL SELECT 'semester', semester_id::VARCHAR, * FROM $gold_academic_performance
    UNION ALL SELECT 'professor', professor_id::VARCHAR, * FROM $gold_academic_performance
)
WHERE member_key IS NOT NULL
GROUP BY dimension, member_key
