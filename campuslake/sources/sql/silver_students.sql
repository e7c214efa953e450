SELECT * REPLACE ($date(birth_date) AS birth_date, $date(enrolled_at) AS enrolled_at)
FROM students
