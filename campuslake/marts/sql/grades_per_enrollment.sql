SELECT enrollment_id, count(*) AS assessment_count, coalesce(sum(weight), 0) AS weight_sum,
    coalesce(sum(score * weight), 0)::DOUBLE / nullif(weight_sum, 0)::DOUBLE AS normalized_grade,
    weight_sum NOT BETWEEN 0.99 AND 1.01 AS has_invalid_weight_sum
FROM grades
WHERE enrollment_id IS NOT NULL
GROUP BY enrollment_id
