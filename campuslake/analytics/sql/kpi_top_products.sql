SELECT row_number() OVER (ORDER BY sales_amount DESC, product_id) AS ranking, *
FROM (
    SELECT currency, product_id, sku, product_name, product_category,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(line_total), 0) AS sales_amount,
        count(DISTINCT invoice_id) AS invoice_count
    FROM $gold_product_sales
    WHERE sku IS NOT NULL AND product_name IS NOT NULL AND product_category IS NOT NULL AND currency = (
        SELECT currency FROM $gold_product_sales WHERE currency IS NOT NULL
        GROUP BY currency ORDER BY count(*) DESC, currency LIMIT 1
    )
    GROUP BY ALL
)
QUALIFY ranking <= 10
