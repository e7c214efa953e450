SELECT count(*) AS rows_checked, count(*) FILTER (difference > 0.01) AS invalid_rows,
    max(difference)::DECIMAL(38, 4) AS maximum_difference, invalid_rows = 0 AS is_valid
FROM (SELECT abs(line_total - quantity * unit_price) AS difference FROM invoice_items)
