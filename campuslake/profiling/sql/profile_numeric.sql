SELECT table_name, column_name,
    min(TRY_CAST(value AS DECIMAL(38, 4))) AS minimum, max(TRY_CAST(value AS DECIMAL(38, 4))) AS maximum
FROM $declared_ranges LEFT JOIN $source_cells USING (table_name, column_name)
GROUP BY table_name, column_name
