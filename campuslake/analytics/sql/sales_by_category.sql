SELECT currency, category AS product_category, count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(line_total), 0) AS sales_amount,
    count(DISTINCT invoice_id) AS invoice_count, avg(line_total) AS average_line_value
FROM invoice_items JOIN invoices USING (invoice_id) JOIN products USING (product_id)
WHERE currency IS NOT NULL AND category IS NOT NULL
GROUP BY currency, category
