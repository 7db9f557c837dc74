SELECT effort_id, activity_id,
       arg_min(effort_key, (ingested_at, effort_key)) AS effort_key, min(ingested_at) AS ingested_at,
       count(*) AS copies
FROM activity_efforts GROUP BY effort_id, activity_id
