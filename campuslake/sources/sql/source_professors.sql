SELECT record_id AS professor_id, first_name, last_name, hired_at
FROM course_catalog
WHERE source_table = 'professors'
