SELECT currency, count(*) AS invoice_count,
    coalesce(sum(invoice_total), 0) AS invoiced_amount,
    sum(i.paid_amount) AS paid_amount,
    coalesce(sum(balance_amount) FILTER (balance_amount > 0), 0) AS outstanding_amount,
    coalesce(-sum(balance_amount) FILTER (balance_amount < 0), 0) AS overpayment_amount,
    count(*) FILTER (balance_amount > 0.01) AS outstanding_invoices,
    count(*) FILTER (balance_amount > 0) AS positive_balance_without_tolerance,
    count(*) FILTER (invoice_status = 'overdue') AS overdue_invoices,
    count(*) FILTER (invoice_item_count = 0) AS invoices_without_items,
    count(*) FILTER (payment_count = 0) AS invoices_without_payments,
    count(*) FILTER (invoice_item_count > 0 AND (abs(invoice_item_difference) <= 0.01) IS NOT TRUE)
        AS item_mismatches,
    item_mismatches + invoices_without_items AS combined_item_quality_alerts,
    overdue_invoices / count(*) AS overdue_rate,
    coalesce(sum(i.paid_amount)::DOUBLE / nullif(invoiced_amount, 0)::DOUBLE, 0) AS collection_rate
FROM $gold_invoice_financial i
WHERE currency IS NOT NULL
GROUP BY currency
