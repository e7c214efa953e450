SELECT record_id AS semester_id, code, semester_year, semester_half, start_date, end_date
FROM course_catalog
WHERE source_table = 'semesters'
