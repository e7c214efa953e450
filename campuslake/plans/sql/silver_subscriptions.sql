SELECT * REPLACE (CASE WHEN end_date_quality_valid THEN end_date END AS end_date)
FROM (
    SELECT *, coalesce(end_date::DATE >= start_date::DATE, true) AS end_date_quality_valid
    FROM (SELECT * REPLACE ($date(start_date) AS start_date, $date(end_date) AS end_date) FROM subscriptions)
)
