SELECT *
FROM (
    SELECT 'invalid_weight_sum', 'academic_performance', invalid_weight_enrollments FROM $kpi_academic
    UNION ALL
    SELECT 'no_items', 'invoice_financial', invoices_without_items FROM $audit_invoice_financial
    UNION ALL
    SELECT 'no_payments', 'invoice_financial', invoices_without_payments FROM $audit_invoice_financial
    UNION ALL
    SELECT 'item_mismatch', 'invoice_financial', invoice_item_mismatches FROM $audit_invoice_financial
    UNION ALL
    SELECT 'item_alert', 'invoice_financial', invoices_without_items + invoice_item_mismatches
    FROM $audit_invoice_financial
    UNION ALL
    SELECT 'invalid_end_date', 'subscription_portfolio', invalid_end_dates FROM $kpi_subscriptions
    UNION ALL
    SELECT 'invalid_close_date', 'crm_opportunity', invalid_close_dates FROM $kpi_opportunities
) AS alerts (quality_indicator, mart_name, affected_rows)
