SELECT student_id, count(*) AS invoice_count,
    count(*) FILTER (invoice_status = 'paid') AS paid_invoice_count,
    count(*) FILTER (invoice_status = 'pending') AS pending_invoice_count,
    count(*) FILTER (invoice_status = 'overdue') AS overdue_invoice_count,
    count(*) FILTER (is_outstanding) AS outstanding_invoice_count,
    count(*) FILTER (is_overpaid) AS overpaid_invoice_count,
    count(*) FILTER (invoice_item_count = 0) AS invoices_without_items,
    count(*) FILTER (payment_count = 0) AS invoices_without_payments,
    count(*) FILTER (has_invoice_items AND NOT invoice_items_match_header) AS invoice_item_mismatch_count,
    count(*) FILTER (NOT payment_status_matches_balance) AS payment_status_mismatch_count,
    count(DISTINCT currency) AS invoice_currency_count
FROM $gold_invoice_financial
WHERE student_id IS NOT NULL
GROUP BY student_id
