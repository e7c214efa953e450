SELECT *, row_number() OVER (ORDER BY conversion_rate DESC, leads DESC, lead_source) AS ranking
FROM (
    SELECT source AS lead_source, count(*) AS leads, count(*) FILTER (status = 'converted') AS converted,
        avg(score) AS average_score, converted / count(*) AS conversion_rate
    FROM $source_leads
    WHERE source IS NOT NULL
    GROUP BY source
)
