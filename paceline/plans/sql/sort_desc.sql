SELECT rank() OVER (ORDER BY activity_id DESC) AS rank, activity_id, start_date, activity_name, ingested_at
FROM activities
