SELECT source AS lead_source, count(*) AS total_leads,
    count(*) FILTER (status = 'converted') AS converted_leads,
    count(*) FILTER (status = 'qualified') AS qualified_leads,
    count(*) FILTER (status = 'lost') AS lost_leads,
    converted_leads / count(*) AS lead_conversion_rate,
    avg(score) AS average_lead_score
FROM $source_leads
GROUP BY source
