WITH whole_rows AS (
    SELECT table_name, list(value ORDER BY column_name) AS cells, count(*) - count(value) AS nulls
    FROM $source_cells
    GROUP BY table_name, row_no
), kinds AS (
    SELECT table_name, count(*) FILTER (kind = 'number') AS numeric_columns,
        count(*) FILTER (kind IN ('text', 'date')) AS text_columns
    FROM $source_columns
    GROUP BY table_name
)
SELECT domain, table_name, row_count, column_count,
    coalesce(sum(nulls), 0)::BIGINT AS null_cells,
    row_count - count(DISTINCT cells) AS duplicate_rows,
    numeric_columns, text_columns, null_cells + duplicate_rows > 0 AS has_findings
FROM $source_shapes JOIN kinds USING (table_name) LEFT JOIN whole_rows USING (table_name)
GROUP BY domain, table_name, row_count, column_count, numeric_columns, text_columns
