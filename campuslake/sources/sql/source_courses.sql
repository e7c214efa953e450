SELECT record_id AS course_id, code, name, credits, department, professor_id
FROM course_catalog
WHERE source_table = 'courses'
