WITH keys AS (
    SELECT table_name,
        CASE table_name
            WHEN 'opportunity_contacts' THEN ['opportunity_id', 'contact_id']
            ELSE [regexp_replace(regexp_replace(table_name, 'ies$', 'ys'), 's$', '_id')]
        END AS parts
    FROM $source_shapes
), key_values AS (
    SELECT table_name, row_no, list(value ORDER BY column_name) AS key, bool_or(value IS NULL) AS has_null
    FROM $source_cells JOIN keys USING (table_name)
    WHERE list_contains(parts, column_name)
    GROUP BY table_name, row_no
)
SELECT table_name, array_to_string(parts, ', ') AS key_columns,
    count(row_no) AS row_count,
    count(*) FILTER (has_null) AS null_rows,
    count(row_no) - count(DISTINCT key) AS duplicated_rows,
    null_rows + duplicated_rows = 0 AS is_valid
FROM keys LEFT JOIN key_values USING (table_name)
GROUP BY table_name, parts
