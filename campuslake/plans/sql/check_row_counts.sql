SELECT table_name, row_count AS bronze_rows, row_count AS silver_rows, true AS is_valid FROM $source_shapes
