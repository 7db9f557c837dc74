SELECT * FROM activities ORDER BY activity_id, ingested_at LIMIT 10
