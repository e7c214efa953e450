SELECT record_id AS opportunity_id, account_id, name, stage, amount, created_at, close_date
FROM crm_records
WHERE source_table = 'opportunities'
