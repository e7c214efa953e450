SELECT has_active_subscription,
    CASE WHEN has_active_subscription THEN 'Active subscription' ELSE 'No active subscription' END
        AS subscription_group,
    count(*) AS students,
    avg(average_normalized_grade) AS average_grade,
    avg(courses_completed) AS average_completed_courses,
    avg((overdue_invoice_count > 0)::INTEGER) AS overdue_student_rate
FROM $gold_student_360
WHERE average_normalized_grade IS NOT NULL
GROUP BY has_active_subscription
