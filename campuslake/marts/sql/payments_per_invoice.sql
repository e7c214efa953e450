SELECT invoice_id, count(*) AS payment_count, coalesce(sum(amount), 0) AS paid_amount,
    min(paid_at) AS first_payment_at, max(paid_at) AS last_payment_at
FROM $silver_payments
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
