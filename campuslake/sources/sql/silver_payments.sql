SELECT * REPLACE ($date(paid_at) AS paid_at)
FROM payments
