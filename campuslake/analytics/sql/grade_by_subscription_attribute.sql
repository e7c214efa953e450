SELECT attribute_name, attribute_value, count(*) AS students,
    count(average_normalized_grade) AS graded_students, avg(average_normalized_grade) AS average_grade
FROM (
    SELECT student_id, 'subscription_status' AS attribute_name, subscription_status AS attribute_value
    FROM $gold_subscription_portfolio
    UNION
    SELECT student_id, 'product_category', product_category FROM $gold_subscription_portfolio
)
JOIN $gold_student_360 USING (student_id)
WHERE attribute_value IS NOT NULL
GROUP BY attribute_name, attribute_value
