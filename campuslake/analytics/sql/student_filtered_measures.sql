WITH countries AS (
    SELECT student_country, count(*) AS students, sum(courses_enrolled)::BIGINT AS enrollments,
        sum(subscription_count)::BIGINT AS subscriptions
    FROM $gold_student_360
    WHERE student_country IS NOT NULL
    GROUP BY student_country
), billed AS (
    SELECT country AS student_country, currency, count(*) AS invoices, sum(invoice_total) AS invoiced
    FROM students JOIN $gold_invoice_financial USING (student_id)
    GROUP BY ALL
), sold AS (
    SELECT country AS student_country, currency, count(*) AS lines, sum(quantity) AS units,
        sum(line_total) AS sales
    FROM students JOIN $gold_product_sales USING (student_id)
    GROUP BY ALL
)
SELECT student_country, currency, students, enrollments, subscriptions,
    coalesce(invoices, 0) AS invoices, coalesce(lines, 0) AS invoice_lines,
    coalesce(invoiced, 0) AS invoiced_amount, coalesce(units, 0)::BIGINT AS units_sold,
    coalesce(sales, 0) AS sales_amount
FROM (SELECT *, unnest(['ARS', 'BRL', 'CLP', 'COP', 'EUR', 'MXN', 'PEN', 'USD']) AS currency FROM countries)
LEFT JOIN billed USING (student_country, currency)
LEFT JOIN sold USING (student_country, currency)
