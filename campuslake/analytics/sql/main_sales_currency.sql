SELECT currency, count(*) AS row_count
FROM invoice_items JOIN invoices USING (invoice_id)
WHERE currency IS NOT NULL
GROUP BY currency
ORDER BY row_count DESC, currency
LIMIT 1
