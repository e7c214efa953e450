WITH means AS (
    SELECT avg(lead_score) AS score, coalesce(100 * avg(is_converted::INTEGER), 0) AS percentage
    FROM $gold_crm_lead
)
SELECT count(*) AS actual_rows,
    (SELECT count(*) FROM $source_leads) AS expected_rows,
    count(*) - count(lead_id) AS null_lead_ids,
    count(*) - count(DISTINCT [lead_id]) AS duplicated_lead_ids,
    count(*) - count(lead_source) AS missing_sources,
    count(*) - count(lead_status) AS missing_statuses,
    count(*) - count(lead_score) AS missing_scores,
    count(*) - count(created_at) AS missing_created_dates,
    count(*) FILTER (lead_score IS NULL OR lead_score < 0 OR lead_score > 100) AS invalid_scores,
    count(*) FILTER (is_new != (status = 'new')) AS invalid_new_flags,
    count(*) FILTER (is_contacted != (status = 'contacted')) AS invalid_contacted_flags,
    count(*) FILTER (is_qualified != (status = 'qualified')) AS invalid_qualified_flags,
    count(*) FILTER (is_converted != (status = 'converted')) AS invalid_converted_flags,
    count(*) FILTER (is_lost != (status = 'lost')) AS invalid_lost_flags,
    count(*) FILTER (is_open != (status IN ('new', 'contacted', 'qualified'))) AS invalid_open_flags,
    count(*) FILTER (is_closed != (status IN ('converted', 'lost'))) AS invalid_closed_flags,
    count(*) FILTER (status NOT IN ('new', 'contacted', 'qualified', 'converted', 'lost'))
        AS invalid_status_flag_totals,
    count(*) FILTER (is_open AND is_closed) AS contradictory_open_closed_flags,
    count(*) FILTER (is_new) AS new_leads,
    count(*) FILTER (is_contacted) AS contacted_leads,
    count(*) FILTER (is_qualified) AS qualified_leads,
    count(*) FILTER (is_converted) AS converted_leads,
    count(*) FILTER (is_lost) AS lost_leads,
    count(*) FILTER (is_open) AS open_leads,
    count(*) FILTER (is_closed) AS closed_leads,
    count(DISTINCT lead_source) AS lead_source_count,
    (SELECT $two_places(score)::DOUBLE FROM means) AS average_lead_score,
    (SELECT $two_places(percentage)::DOUBLE / 100 FROM means) AS lead_conversion_rate,
    actual_rows = (SELECT count(*) FROM $source_leads) AND 0 = greatest(
        null_lead_ids, duplicated_lead_ids, missing_sources, missing_statuses, missing_scores,
        missing_created_dates, invalid_scores, invalid_new_flags, invalid_contacted_flags,
        invalid_qualified_flags, invalid_converted_flags, invalid_lost_flags, invalid_open_flags,
        invalid_closed_flags, invalid_status_flag_totals, contradictory_open_closed_flags
    ) AS is_valid
FROM (SELECT *, coalesce(lead_status, '') AS status FROM $gold_crm_lead)
