WITH ld AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY effort_id ORDER BY ingested_at DESC, activity_id ASC NULLS LAST,
        segment_name DESC NULLS LAST, activity_name DESC NULLS LAST, activity_type DESC NULLS LAST,
        segment_elevation_high DESC NULLS LAST, segment_elevation_low DESC NULLS LAST,
        segment_distance DESC NULLS LAST, activity_max_speed DESC NULLS LAST, activity_avg_speed DESC NULLS LAST,
        activity_start_date DESC NULLS LAST, segment_pr_date DESC NULLS LAST, segment_pr_time DESC NULLS LAST,
        ingest_file_name DESC NULLS LAST) AS rn
    FROM effort_details) WHERE rn = 1),
la AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id
        ORDER BY ingested_at DESC, start_date DESC NULLS LAST, activity_name DESC NULLS LAST,
        distance DESC NULLS LAST, moving_time DESC NULLS LAST, elapsed_time DESC NULLS LAST,
        sport_type DESC NULLS LAST, total_elevation_gain DESC NULLS LAST, ingest_file_name DESC NULLS LAST) AS rn
    FROM activities) WHERE rn = 1)
SELECT d.effort_id, d.activity_id, d.segment_name, d.segment_distance, d.segment_pr_time, d.segment_pr_date,
       a.sport_type, a.start_date, a.distance, d.segment_elevation_high - d.segment_elevation_low AS climb
FROM ld d LEFT JOIN la a USING (activity_id)
