SELECT * REPLACE ($date(start_date) AS start_date, $date(end_date) AS end_date)
FROM $source_semesters
