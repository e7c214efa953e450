SELECT lead_id, first_name, last_name, first_name || ' ' || last_name AS lead_name, email,
    source AS lead_source, status AS lead_status, score AS lead_score, created_at,
    (status = 'new') IS TRUE AS is_new,
    (status = 'contacted') IS TRUE AS is_contacted,
    (status = 'qualified') IS TRUE AS is_qualified,
    (status = 'converted') IS TRUE AS is_converted,
    (status = 'lost') IS TRUE AS is_lost,
    is_new OR is_contacted OR is_qualified AS is_open,
    is_converted OR is_lost AS is_closed
FROM $silver_leads
