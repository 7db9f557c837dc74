SELECT 'activity_ledger' AS table_name, count(*) AS rows, count(DISTINCT activity_id) + max(CASE WHEN activity_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys, count(*) > 0 AS has_rows FROM activity_ledger
UNION ALL SELECT 'activities', count(*), count(DISTINCT activity_id) + max(CASE WHEN activity_id IS NULL THEN 1 ELSE 0 END), count(*) > 0 FROM activities
UNION ALL SELECT 'activity_efforts', count(*), count(DISTINCT effort_id) + max(CASE WHEN effort_id IS NULL THEN 1 ELSE 0 END), count(*) > 0 FROM activity_efforts
UNION ALL SELECT 'effort_details', count(*), count(DISTINCT effort_id) + max(CASE WHEN effort_id IS NULL THEN 1 ELSE 0 END), count(*) > 0 FROM effort_details
