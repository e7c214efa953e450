SELECT grouping(semester_code) = 0 AS by_semester,
    grouping(department) = 0 AS by_department,
    grouping(enrollment_status) = 0 AS by_status,
    semester_code, department, enrollment_status, count(*) AS enrollments,
    count(*) FILTER (status = 'completed') AS completed_enrollments,
    count(*) FILTER (status = 'failed') AS failed_enrollments,
    count(*) FILTER (status = 'dropped') AS dropped_enrollments,
    count(*) FILTER (has_invalid_weight_sum) AS invalid_weight_enrollments,
    completed_enrollments / count(*) AS completion_rate,
    failed_enrollments / count(*) AS failure_rate,
    dropped_enrollments / count(*) AS dropout_rate,
    invalid_weight_enrollments / count(*) AS invalid_weight_rate,
    avg(normalized_grade) AS average_grade
FROM (SELECT *, enrollment_status AS status FROM $gold_academic_performance)
GROUP BY CUBE (semester_code, department, enrollment_status)
HAVING count(*) > 0
