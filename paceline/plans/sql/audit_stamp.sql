-- run_ts: 2027-01-01T00:00:00+00:00
SELECT effort_key, effort_id, activity_id, 'segment_efforts_ids' AS ingest_file_name, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS ingested_at FROM activity_efforts
