SELECT sort_order, table_name, key_column, expected_rows, actual_rows AS published_rows,
    actual_rows - duplicated AS distinct_keys, actual_rows AS exported_rows,
    actual_rows = expected_rows AND duplicated = 0 AS load_verified, is_valid AS audit_passed
FROM (
    SELECT 1, 'academic_performance', 'enrollment_id', duplicated_enrollment_ids,
        expected_rows, actual_rows, is_valid
    FROM $audit_academic_performance
    UNION ALL
    SELECT 2, 'invoice_financial', 'invoice_id', duplicated_invoice_ids, expected_rows, actual_rows, is_valid
    FROM $audit_invoice_financial
    UNION ALL
    SELECT 3, 'product_sales', 'invoice_item_id', duplicated_invoice_item_ids,
        expected_rows, actual_rows, is_valid
    FROM $audit_product_sales
    UNION ALL
    SELECT 4, 'subscription_portfolio', 'subscription_id', duplicated_subscription_ids,
        expected_rows, actual_rows, is_valid
    FROM $audit_subscription_portfolio
    UNION ALL
    SELECT 5, 'crm_opportunity', 'opportunity_id', duplicated_opportunity_ids,
        expected_rows, actual_rows, is_valid
    FROM $audit_crm_opportunity
    UNION ALL
    SELECT 6, 'crm_lead', 'lead_id', duplicated_lead_ids, expected_rows, actual_rows, is_valid
    FROM $audit_crm_lead
    UNION ALL
    SELECT 7, 'student_360', 'student_id', duplicated_student_ids, expected_rows, actual_rows, is_valid
    FROM $audit_student_360
) AS audits (sort_order, table_name, key_column, duplicated)
