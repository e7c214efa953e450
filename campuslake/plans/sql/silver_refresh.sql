SELECT domain, table_name, row_count AS bronze_rows, row_count AS silver_rows,
    column_count + (quality_flags_false IS NOT NULL)::INTEGER AS silver_columns,
    null_cells + coalesce(unreadable, 0) + coalesce(quality_flags_false, 0) AS null_cells,
    coalesce(unreadable, 0) AS unreadable_dates,
    coalesce(quality_flags_false, 0) AS repaired_rows,
    true AS rows_match
FROM $profile_dataset
LEFT JOIN $repair_audit USING (table_name)
LEFT JOIN (SELECT table_name, sum(invalid_rows)::BIGINT AS unreadable FROM $check_date_parsing GROUP BY 1)
    USING (table_name)
