SELECT record_id AS account_id, name, industry, country, annual_revenue, employees, created_at
FROM crm_records
WHERE source_table = 'accounts'
