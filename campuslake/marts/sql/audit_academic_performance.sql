SELECT count(*) AS actual_rows,
    (SELECT count(*) FROM enrollments) AS expected_rows,
    count(*) - count(enrollment_id) AS null_enrollment_ids,
    count(*) - count(DISTINCT [enrollment_id]) AS duplicated_enrollment_ids,
    count(*) - count(customer_id) AS missing_customers,
    count(*) - count(course_name) AS missing_courses,
    count(*) - count(professor_name) AS missing_professors,
    count(*) - count(semester_code) AS missing_semesters,
    count(*) FILTER (has_grades AND weight_sum = 0) AS zero_weight_sums,
    count(*) FILTER (normalized_grade < 0 OR normalized_grade > 100) AS invalid_normalized_grades,
    actual_rows = (SELECT count(*) FROM enrollments) AND 0 = greatest(
        null_enrollment_ids, duplicated_enrollment_ids, missing_customers, missing_courses,
        missing_professors, missing_semesters, zero_weight_sums, invalid_normalized_grades
    ) AS is_valid
FROM $gold_academic_performance
