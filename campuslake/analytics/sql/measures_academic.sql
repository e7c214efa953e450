SELECT semester_code, count(*) AS total_enrollments,
    count(*) FILTER (enrollment_status = 'completed') AS completed_enrollments,
    count(*) FILTER (enrollment_status = 'failed') AS failed_enrollments,
    count(*) FILTER (enrollment_status = 'dropped') AS dropped_enrollments,
    completed_enrollments / count(*) AS completion_rate,
    failed_enrollments / count(*) AS failure_rate,
    dropped_enrollments / count(*) AS dropout_rate,
    avg(normalized_grade) FILTER (has_grades) AS average_normalized_grade,
    count(*) FILTER (has_invalid_weight_sum) AS invalid_weight_enrollments,
    invalid_weight_enrollments / count(*) AS invalid_weight_rate
FROM $gold_academic_performance
GROUP BY semester_code
