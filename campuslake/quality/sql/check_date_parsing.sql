SELECT table_name, column_name, count(value) AS filled_rows,
    count(value) - count($date(value)) AS invalid_rows, invalid_rows = 0 AS is_valid
FROM $source_columns LEFT JOIN $source_cells USING (table_name, column_name)
WHERE kind = 'date'
GROUP BY table_name, column_name
