SELECT customer_segment, count(*) AS students,
    sum(courses_completed)::BIGINT AS completed_courses,
    avg(courses_completed) AS average_completed_courses,
    count(*) FILTER (active_subscription_count > 0) AS students_with_active_subscription,
    count(*) FILTER (active_subscription_count = 0) AS students_without_active_subscription,
    students_with_active_subscription / count(*) AS active_subscription_rate
FROM $gold_student_360
WHERE customer_segment IS NOT NULL
GROUP BY customer_segment
