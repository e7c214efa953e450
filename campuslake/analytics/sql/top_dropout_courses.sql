SELECT row_number() OVER (ORDER BY dropout_rate DESC, dropped_enrollments DESC, course_id) AS ranking, *
FROM (
    SELECT course_id, code AS course_code, name AS course_name, department, count(*) AS enrollments,
        count(*) FILTER (status = 'dropped') AS dropped_enrollments,
        dropped_enrollments / count(*) AS dropout_rate
    FROM enrollments JOIN $source_courses USING (course_id)
    GROUP BY course_id, code, name, department
)
QUALIFY ranking <= 10
