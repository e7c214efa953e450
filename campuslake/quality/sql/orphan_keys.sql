SELECT child_table, child_column, parent_table, value AS missing_key, count(*) AS orphan_rows
FROM $referring_cells
WHERE value IS NOT NULL AND NOT has_parent
GROUP BY ALL
