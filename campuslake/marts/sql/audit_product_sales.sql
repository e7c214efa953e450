SELECT count(*) AS actual_rows,
    (SELECT count(*) FROM invoice_items) AS expected_rows,
    count(*) - count(invoice_item_id) AS null_invoice_item_ids,
    count(*) - count(DISTINCT [invoice_item_id]) AS duplicated_invoice_item_ids,
    count(*) - count(issued_at) AS missing_invoices,
    count(*) - count(customer_segment) AS missing_customers,
    count(*) - count(sku) AS missing_products,
    count(*) - count(currency) AS missing_currencies,
    count(*) FILTER (quantity < 1) AS non_positive_quantities,
    count(*) FILTER (unit_price < 0) AS negative_unit_prices,
    count(*) FILTER (line_total < 0) AS negative_line_totals,
    count(*) FILTER (abs(quantity * unit_price - line_total) > 0.01) AS invalid_line_calculations,
    count(student_id) AS student_sales_lines,
    count(*) - count(student_id) AS non_student_sales_lines,
    count(DISTINCT currency) AS currency_count,
    count(DISTINCT product_category) AS product_category_count,
    actual_rows = (SELECT count(*) FROM invoice_items) AND 0 = greatest(
        null_invoice_item_ids, duplicated_invoice_item_ids, missing_invoices, missing_customers,
        missing_products, missing_currencies, non_positive_quantities, negative_unit_prices,
        negative_line_totals, invalid_line_calculations
    ) AS is_valid
FROM $gold_product_sales
