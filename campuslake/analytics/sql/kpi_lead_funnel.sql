SELECT *, (SELECT count(*) FROM $source_leads WHERE status = lead_status) AS lead_count
FROM (VALUES (1, 'new'), (2, 'contacted'), (3, 'qualified'), (4, 'converted'), (5, 'lost'))
    AS stages (sort_order, lead_status)
