SELECT table_name, column_name, lower_bound, upper_bound,
    count(row_no) FILTER (number IS NULL OR number < lower_bound OR number > upper_bound) AS invalid_rows,
    count(row_no) - count(value) AS null_rows,
    invalid_rows = 0 AS is_valid
FROM $declared_ranges
LEFT JOIN (SELECT *, TRY_CAST(value AS DECIMAL(38, 4)) AS number FROM $source_cells)
    USING (table_name, column_name)
GROUP BY table_name, column_name, lower_bound, upper_bound
