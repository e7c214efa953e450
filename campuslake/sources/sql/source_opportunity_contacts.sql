SELECT opportunity_id, contact_id
FROM crm_records
WHERE source_table = 'opportunity_contacts'
