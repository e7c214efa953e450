SELECT count(*) AS actual_rows,
    (SELECT count(*) FROM invoices) AS expected_rows,
    count(*) - count(invoice_id) AS null_invoice_ids,
    count(*) - count(DISTINCT [invoice_id]) AS duplicated_invoice_ids,
    count(*) - count(customer_segment) AS missing_customers,
    count(*) - count(currency) AS missing_currencies,
    count(*) FILTER (invoice_total < 0) AS negative_invoice_totals,
    count(*) FILTER (invoice_item_total < 0) AS negative_invoice_item_totals,
    count(*) FILTER (paid_amount < 0) AS negative_paid_amounts,
    count(*) FILTER (abs(balance_amount - (invoice_total - paid_amount)) > 0.01)
        AS invalid_balance_calculations,
    count(*) FILTER (abs(balance_amount - (outstanding_amount - overpayment_amount)) > 0.01)
        AS invalid_balance_splits,
    count(*) FILTER (is_outstanding AND is_overpaid) AS contradictory_balance_flags,
    count(*) FILTER (has_invoice_items != (invoice_item_count > 0)) AS invalid_item_flags,
    count(*) FILTER (has_payments != (payment_count > 0)) AS invalid_payment_flags,
    count(student_id) AS student_invoices,
    count(*) FILTER (invoice_item_count = 0) AS invoices_without_items,
    count(*) FILTER (payment_count = 0) AS invoices_without_payments,
    count(*) FILTER (has_invoice_items AND NOT invoice_items_match_header) AS invoice_item_mismatches,
    count(*) FILTER (is_balanced) AS balanced_invoices,
    count(*) FILTER (is_outstanding) AS outstanding_invoices,
    count(*) FILTER (is_overpaid) AS overpaid_invoices,
    count(*) FILTER (NOT payment_status_matches_balance) AS status_balance_mismatches,
    actual_rows = (SELECT count(*) FROM invoices) AND 0 = greatest(
        null_invoice_ids, duplicated_invoice_ids, missing_customers, missing_currencies,
        negative_invoice_totals, negative_invoice_item_totals, negative_paid_amounts,
        invalid_balance_calculations, invalid_balance_splits, contradictory_balance_flags,
        invalid_item_flags, invalid_payment_flags
    ) AS is_valid
FROM $gold_invoice_financial
