SELECT * REPLACE ($date(occurred_at) AS occurred_at)
FROM activities
