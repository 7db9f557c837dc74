SELECT 'activity_ledger' AS table_name, ingested_at, min(ingest_file_name) AS ingest_file_name, count(*) AS rows,
       count(DISTINCT activity_id) + max(CASE WHEN activity_id IS NULL THEN 1 ELSE 0 END) AS keys FROM activity_ledger GROUP BY ingested_at
UNION ALL SELECT 'activities', ingested_at, min(ingest_file_name), count(*), count(DISTINCT activity_id) + max(CASE WHEN activity_id IS NULL THEN 1 ELSE 0 END) FROM activities GROUP BY ingested_at
UNION ALL SELECT 'activity_efforts', ingested_at, min(ingest_file_name), count(*), count(DISTINCT effort_id) + max(CASE WHEN effort_id IS NULL THEN 1 ELSE 0 END) FROM activity_efforts GROUP BY ingested_at
UNION ALL SELECT 'effort_details', ingested_at, min(ingest_file_name), count(*), count(DISTINCT effort_id) + max(CASE WHEN effort_id IS NULL THEN 1 ELSE 0 END) FROM effort_details GROUP BY ingested_at
