SELECT * EXCLUDE (grade), $two_places(grade)::DOUBLE AS average_normalized_grade
FROM (
    SELECT student_id, count(*) AS courses_enrolled,
        count(*) FILTER (enrollment_status = 'active') AS courses_active,
        count(*) FILTER (enrollment_status = 'completed') AS courses_completed,
        count(*) FILTER (enrollment_status = 'dropped') AS courses_dropped,
        count(*) FILTER (enrollment_status = 'failed') AS courses_failed,
        coalesce(sum(credits), 0)::BIGINT AS total_credits_enrolled,
        coalesce(sum(credits) FILTER (enrollment_status = 'completed'), 0)::BIGINT AS total_credits_completed,
        sum(e.assessment_count)::BIGINT AS assessment_count,
        count(*) FILTER (has_grades) AS enrollments_with_grades,
        count(*) FILTER (has_invalid_weight_sum) AS enrollments_with_invalid_weight_sum,
        avg(normalized_grade) AS grade
    FROM $gold_academic_performance e
    WHERE student_id IS NOT NULL
    GROUP BY student_id
)
