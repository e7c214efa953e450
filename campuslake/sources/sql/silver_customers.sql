SELECT * REPLACE ($date(created_at) AS created_at)
FROM customers
