SELECT l.invoice_item_id, l.invoice_id, i.customer_id,
    c.external_ref AS student_id, c.external_ref IS NOT NULL AS is_student_customer,
    c.segment AS customer_segment, c.country AS customer_country,
    l.product_id, p.sku, p.name AS product_name, p.category AS product_category,
    $two_places(p.monthly_price)::DECIMAL(18, 2) AS product_monthly_price, p.active AS product_active,
    i.issued_at, i.status AS invoice_status, i.currency,
    l.quantity, $two_places(l.unit_price)::DECIMAL(18, 2) AS unit_price, l.line_total
FROM invoice_items l
LEFT JOIN $silver_invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN customers c ON c.customer_id = i.customer_id
