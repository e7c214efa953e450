SELECT currency, product_id, sku, count(*) AS invoice_lines, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(line_total), 0) AS sales_amount, count(DISTINCT invoice_id) AS product_invoice_count,
    avg(line_total) AS average_line_value
FROM $gold_product_sales
GROUP BY currency, product_id, sku
