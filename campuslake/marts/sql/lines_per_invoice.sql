SELECT invoice_id, count(*) AS invoice_item_count, coalesce(sum(line_total), 0) AS invoice_item_total
FROM invoice_items
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
