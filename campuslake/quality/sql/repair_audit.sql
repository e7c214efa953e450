SELECT table_name, count(record_id) AS source_invalid_rows,
    count(*) FILTER (end_at::DATE = start_at::DATE) AS silver_invalid_rows,
    count(*) FILTER (end_at::DATE < start_at::DATE) AS quality_flags_false
FROM (VALUES ('subscriptions'), ('opportunities')) AS repaired (table_name)
LEFT JOIN $invalid_date_rows USING (table_name)
GROUP BY table_name
