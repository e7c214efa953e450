SELECT count(*) AS invoices,
    count(*) FILTER (payment_count = 0) AS without_payments,
    count(*) FILTER (balance_amount BETWEEN -0.01 AND 0.01) AS balanced_within_0_01,
    count(*) FILTER (balance_amount > 0.01) AS material_outstanding,
    count(*) FILTER (balance_amount > 0) AS positive_without_tolerance,
    count(*) FILTER (balance_amount < -0.01) AS material_overpayment
FROM $gold_invoice_financial
