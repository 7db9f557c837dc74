SELECT 'activity_ledger' AS table_name, activity_id, NULL::BIGINT AS effort_id, count(*) AS copies,
       count(DISTINCT (activity_id, ingest_file_name)) AS versions
FROM activity_ledger GROUP BY activity_id HAVING count(*) > 1
UNION ALL
SELECT 'activities', activity_id, NULL::BIGINT, count(*),
       count(DISTINCT (activity_id, start_date, activity_name, distance, moving_time, elapsed_time, sport_type, total_elevation_gain, ingest_file_name))
FROM activities GROUP BY activity_id HAVING count(*) > 1
UNION ALL
SELECT 'activity_efforts', activity_id, effort_id, count(*), count(DISTINCT (effort_key, effort_id, activity_id, ingest_file_name))
FROM activity_efforts GROUP BY activity_id, effort_id HAVING count(*) > 1
UNION ALL
SELECT 'effort_details', NULL::BIGINT, effort_id, count(*),
       count(DISTINCT (effort_id, segment_name, activity_id, activity_name, activity_type, segment_elevation_high,
                       segment_elevation_low, segment_distance, activity_max_speed, activity_avg_speed,
                       activity_start_date, segment_pr_date, segment_pr_time, ingest_file_name))
FROM effort_details GROUP BY effort_id HAVING count(*) > 1
