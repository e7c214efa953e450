SELECT child_table, child_column, parent_table, allow_nulls,
    count(row_no) AS child_rows,
    count(row_no) - count(value) AS null_rows,
    count(value) FILTER (NOT has_parent) + CASE WHEN allow_nulls THEN 0 ELSE null_rows END AS orphan_rows,
    orphan_rows = 0 AS is_valid
FROM $declared_references LEFT JOIN $referring_cells USING (child_table, child_column, parent_table)
GROUP BY child_table, child_column, parent_table, allow_nulls
