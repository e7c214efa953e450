SELECT department, count(*) AS enrollments, count(DISTINCT student_id) AS students,
    avg(normalized_grade) AS average_grade,
    count(*) FILTER (enrollment_status = 'completed') / count(*) AS completion_rate,
    row_number() OVER (ORDER BY round(avg(normalized_grade), 10) DESC NULLS LAST, department) AS ranking
FROM $gold_academic_performance
WHERE has_grades AND department IS NOT NULL
GROUP BY department
