WITH steps AS (
    SELECT 1 AS step_no, 'silver' AS step, bool_and(gate_passed) AS passes,
        count(*) FILTER (severity = 'blocking' AND NOT is_valid) AS failed_rules,
        (SELECT sum(row_count) FROM $source_shapes)::BIGINT AS held
    FROM $silver_quality_gate
    UNION ALL
    SELECT sort_order + 1, table_name,
        audit_passed AND (sort_order > 1 OR NOT EXISTS (SELECT 1 FROM $identity_bridge WHERE is_conflict)),
        NULL, published_rows
    FROM $gold_refresh
)
SELECT step_no, step,
    CASE WHEN step_no > failed_at THEN 'skipped' WHEN passes THEN 'succeeded' ELSE 'failed' END AS outcome,
    failed_rules,
    CASE WHEN step_no = 1 OR outcome = 'succeeded' THEN held ELSE 0 END AS rows_written
FROM (SELECT *, min(step_no) FILTER (NOT passes) OVER () AS failed_at FROM steps)
