SELECT domain, table_name, count(*) AS column_count,
    (SELECT count(DISTINCT row_no) FROM $source_cells c WHERE c.table_name = d.table_name) AS row_count
FROM $source_columns d
GROUP BY domain, table_name
