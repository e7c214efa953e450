SELECT * REPLACE ($date(enrolled_at) AS enrolled_at)
FROM enrollments
