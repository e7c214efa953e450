SELECT count(*) AS invoices,
    count(*) FILTER (invoice_item_count = 0) AS invoices_without_items,
    count(*) FILTER (abs(invoice_item_difference) > 0.01) AS mismatches_over_0_01,
    count(*) FILTER (abs(invoice_item_difference) <= 0.01) AS matches_within_0_01
FROM $gold_invoice_financial
