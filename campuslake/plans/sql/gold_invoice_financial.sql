SELECT i.invoice_id, i.customer_id, c.external_ref AS student_id,
    c.segment AS customer_segment, c.country AS customer_country,
    i.issued_at, i.due_at, i.status AS invoice_status, i.currency, i.total AS invoice_total,
    coalesce(l.n, 0) AS invoice_item_count,
    coalesce(l.amount, 0) AS invoice_item_total,
    invoice_item_total - i.total AS invoice_item_difference,
    coalesce(p.n, 0) AS payment_count,
    coalesce(p.amount, 0) AS paid_amount,
    p.first_payment_at, p.last_payment_at,
    i.total - paid_amount AS balance_amount,
    CASE WHEN balance_amount <= 0 THEN 0 ELSE balance_amount END AS outstanding_amount,
    CASE WHEN balance_amount >= 0 THEN 0 ELSE -balance_amount END AS overpayment_amount,
    l.n IS NOT NULL AS has_invoice_items,
    p.n IS NOT NULL AS has_payments,
    c.external_ref IS NOT NULL AS is_student_customer,
    (has_invoice_items AND invoice_item_difference BETWEEN -0.01 AND 0.01) IS TRUE
        AS invoice_items_match_header,
    (balance_amount BETWEEN -0.01 AND 0.01) IS TRUE AS is_balanced,
    (outstanding_amount > 0.01) IS TRUE AS is_outstanding,
    (overpayment_amount > 0.01) IS TRUE AS is_overpaid,
    ((i.status = 'paid' AND NOT is_outstanding) OR (i.status IN ('pending', 'overdue') AND is_outstanding))
        IS TRUE AS payment_status_matches_balance
FROM $silver_invoices i
LEFT JOIN customers c ON c.customer_id = i.customer_id
LEFT JOIN (
    SELECT invoice_id, count(*) AS n, sum(line_total) AS amount FROM invoice_items GROUP BY invoice_id
) l ON l.invoice_id = i.invoice_id
LEFT JOIN (
    SELECT invoice_id, count(*) AS n, sum(amount) AS amount,
        min(paid_at) AS first_payment_at, max(paid_at) AS last_payment_at
    FROM $silver_payments
    GROUP BY invoice_id
) p ON p.invoice_id = i.invoice_id
