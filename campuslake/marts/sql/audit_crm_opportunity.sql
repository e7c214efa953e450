WITH means AS (
    SELECT avg(activity_count) AS activities, avg(contact_count) AS contacts FROM $gold_crm_opportunity
)
SELECT count(*) AS actual_rows,
    (SELECT count(*) FROM $source_opportunities) AS expected_rows,
    count(*) - count(opportunity_id) AS null_opportunity_ids,
    count(*) - count(DISTINCT [opportunity_id]) AS duplicated_opportunity_ids,
    count(*) - count(account_name) AS missing_accounts,
    count(*) - count(stage) AS missing_stages,
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) FILTER (activity_count < 0) AS negative_activity_counts,
    count(*) FILTER (contact_count < 0) AS negative_contact_counts,
    count(*) FILTER (
        activity_count != call_activity_count + demo_activity_count + email_activity_count
            + meeting_activity_count + note_activity_count
    ) AS invalid_activity_type_totals,
    count(*) FILTER (has_activities != (activity_count > 0)) AS invalid_activity_flags,
    count(*) FILTER (has_contacts != (contact_count > 0)) AS invalid_contact_flags,
    count(*) FILTER (is_won != ((stage = 'won') IS TRUE)) AS invalid_won_flags,
    count(*) FILTER (is_lost != ((stage = 'lost') IS TRUE)) AS invalid_lost_flags,
    count(*) FILTER (is_closed != (is_won OR is_lost)) AS invalid_closed_flags,
    count(*) FILTER (is_open = is_closed) AS invalid_open_flags,
    count(*) FILTER (is_open AND is_closed) AS contradictory_open_closed_flags,
    count(close_date) FILTER (invalid_close_date_flag) AS invalid_dates_still_present,
    count(*) FILTER (NOT invalid_close_date_flag AND created_at > close_date) AS invalid_valid_date_orders,
    count(*) FILTER (is_open) AS open_opportunities,
    count(*) FILTER (is_closed) AS closed_opportunities,
    count(*) FILTER (is_won) AS won_opportunities,
    count(*) FILTER (is_lost) AS lost_opportunities,
    count(*) FILTER (NOT has_activities) AS opportunities_without_activities,
    count(*) FILTER (NOT has_contacts) AS opportunities_without_contacts,
    count(*) FILTER (invalid_close_date_flag) AS invalid_close_dates,
    (SELECT $two_places(activities)::DOUBLE FROM means) AS average_activity_count,
    (SELECT $two_places(contacts)::DOUBLE FROM means) AS average_contact_count,
    actual_rows = (SELECT count(*) FROM $source_opportunities) AND 0 = greatest(
        null_opportunity_ids, duplicated_opportunity_ids, missing_accounts, missing_stages, negative_amounts,
        negative_activity_counts, negative_contact_counts, invalid_activity_type_totals,
        invalid_activity_flags, invalid_contact_flags, invalid_won_flags, invalid_lost_flags,
        invalid_closed_flags, invalid_open_flags, contradictory_open_closed_flags,
        invalid_dates_still_present, invalid_valid_date_orders
    ) AS is_valid
FROM $gold_crm_opportunity
