SELECT * REPLACE (CASE WHEN close_date_quality_valid THEN close_date END AS close_date)
FROM (
    SELECT *, coalesce(close_date::DATE >= created_at::DATE, true) AS close_date_quality_valid
    FROM (
        SELECT * REPLACE ($date(created_at) AS created_at, $date(close_date) AS close_date)
        FROM $source_opportunities
    )
)
