SELECT contact_id, email, account_id, phone, title, count(*) OVER (PARTITION BY email) AS contacts_with_email
FROM $source_contacts
WHERE email IS NOT NULL
QUALIFY contacts_with_email > 1
