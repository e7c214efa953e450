SELECT record_id AS lead_id, first_name, last_name, email, source, status, score, created_at
FROM crm_records
WHERE source_table = 'leads'
