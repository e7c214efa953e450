SELECT currency, invoice_status, count(*) AS total_invoices,
    coalesce(sum(invoice_total), 0) AS invoiced_amount,
    sum(i.paid_amount) AS paid_amount,
    coalesce(sum(i.outstanding_amount), 0) AS outstanding_amount,
    coalesce(sum(i.overpayment_amount), 0) AS overpayment_amount,
    count(*) FILTER (is_outstanding) AS outstanding_invoices,
    count(*) FILTER (invoice_status = 'overdue') AS overdue_invoices,
    overdue_invoices / count(*) AS overdue_invoice_rate,
    count(*) FILTER (invoice_item_count = 0) AS invoices_without_items,
    count(*) FILTER (payment_count = 0) AS invoices_without_payments,
    count(*) FILTER (has_invoice_items AND NOT invoice_items_match_header) AS item_mismatches,
    item_mismatches + invoices_without_items AS item_quality_alerts,
    coalesce(sum(i.paid_amount)::DOUBLE / nullif(invoiced_amount, 0)::DOUBLE, 0) AS collection_rate
FROM $gold_invoice_financial i
GROUP BY currency, invoice_status
