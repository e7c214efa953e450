SELECT * REPLACE ($date(issued_at) AS issued_at, $date(due_at) AS due_at)
FROM invoices
