SELECT count(*) AS total_enrollments,
    count(DISTINCT student_id) AS distinct_students,
    count(*) FILTER (enrollment_status = 'completed') AS completed_enrollments,
    count(*) FILTER (enrollment_status = 'failed') AS failed_enrollments,
    count(*) FILTER (enrollment_status = 'dropped') AS dropped_enrollments,
    completed_enrollments / greatest(count(*), 1) AS completion_rate,
    failed_enrollments / greatest(count(*), 1) AS failure_rate,
    dropped_enrollments / greatest(count(*), 1) AS dropout_rate,
    count(*) FILTER (enrollment_status = 'active') / greatest(count(*), 1) AS active_rate,
    avg(normalized_grade) AS average_normalized_grade,
    count(*) FILTER (has_invalid_weight_sum) AS invalid_weight_enrollments,
    invalid_weight_enrollments / greatest(count(*), 1) AS invalid_weight_rate
FROM $gold_academic_performance
