-- Every cell of the source tables as text, with the number of its row.
SELECT 'students' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM students)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'professors' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM $source_professors)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'courses' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM $source_courses)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'semesters' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM $source_semesters)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'enrollments' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM enrollments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'grades' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM grades)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'customers' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'products' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'subscriptions' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM subscriptions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'invoices' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM invoices)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'invoice_items' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM invoice_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'payments' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'accounts' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM $source_accounts)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'contacts' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM $source_contacts)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'leads' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM $source_leads)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'opportunities' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM $source_opportunities)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'opportunity_contacts' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM $source_opportunity_contacts)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'activities' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM activities)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
