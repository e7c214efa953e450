SELECT 'course' AS row_level, department, course_id, course_name, count(*) AS enrollments,
    avg(normalized_grade) AS average_grade
FROM $gold_academic_performance
GROUP BY department, course_id, course_name
UNION ALL
SELECT 'department', department, NULL, NULL, count(*), avg(normalized_grade)
FROM $gold_academic_performance
GROUP BY department
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), avg(normalized_grade) FROM $gold_academic_performance
