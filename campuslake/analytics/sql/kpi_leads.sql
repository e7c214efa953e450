SELECT count(*) AS total_leads,
    count(*) FILTER (status = 'converted') AS converted_leads,
    count(*) FILTER (status = 'qualified') AS qualified_leads,
    count(*) FILTER (status = 'lost') AS lost_leads,
    converted_leads / greatest(count(*), 1) AS lead_conversion_rate,
    avg(score) AS average_lead_score,
    count(DISTINCT source) AS lead_source_count
FROM $source_leads
