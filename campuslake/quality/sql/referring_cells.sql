SELECT r.child_table, r.child_column, r.parent_table, c.row_no, c.value, p.value IS NOT NULL AS has_parent
FROM $declared_references r
JOIN $source_cells c ON c.table_name = r.child_table AND c.column_name = r.child_column
LEFT JOIN (SELECT DISTINCT table_name, column_name, value FROM $source_cells) p
    ON p.table_name = r.parent_table AND p.column_name = r.child_column AND p.value = c.value
