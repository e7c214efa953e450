SELECT record_id AS contact_id, account_id, email, phone, title, created_at
FROM crm_records
WHERE source_table = 'contacts'
