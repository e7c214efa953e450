SELECT count(*) AS enrollments_checked,
    count(*) FILTER (weights < 0.99 OR weights > 1.01) AS invalid_enrollments,
    min(weights) AS minimum_weight_sum, max(weights) AS maximum_weight_sum,
    invalid_enrollments = 0 AS is_valid
FROM (SELECT coalesce(sum(weight), 0) AS weights FROM grades WHERE enrollment_id IS NOT NULL GROUP BY enrollment_id)
