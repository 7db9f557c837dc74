WITH guard AS (
  SELECT DISTINCT response_id, account_id, endpoint, request_key, status, body, fetched_at,
    CASE
      WHEN status IS NULL THEN 'no_response'
      WHEN status <> 200 THEN 'bad_status'
      WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
      WHEN endpoint = 'listing' THEN
        CASE WHEN json_type(body) = 'ARRAY' THEN NULL ELSE 'wrong_shape' END
      WHEN endpoint = 'activity' THEN
        CASE
          WHEN json_type(body) <> 'OBJECT' THEN 'wrong_shape'
          WHEN NOT list_contains(json_keys(body), 'segment_efforts') THEN 'wrong_shape'
          WHEN json_type(body, '$.segment_efforts') = 'NULL' THEN 'null_member'
          WHEN json_type(body, '$.segment_efforts') <> 'ARRAY' THEN 'wrong_shape'
        END
      WHEN endpoint = 'effort' THEN
        CASE
          WHEN json_type(body) <> 'OBJECT' THEN 'wrong_shape'
          WHEN NOT (list_contains(json_keys(body), 'id') AND list_contains(json_keys(body), 'activity')
                    AND list_contains(json_keys(body), 'segment')) THEN 'wrong_shape'
          WHEN json_type(body, '$.id') = 'NULL' OR json_type(body, '$.activity') = 'NULL'
               OR json_type(body, '$.segment') = 'NULL' THEN 'null_member'
          WHEN coalesce(json_type(body, '$.activity.id'), 'NULL') = 'NULL' THEN 'null_member'
        END
    END AS reject_reason
  FROM responses),
key_landings AS (
  SELECT endpoint, request_key,
         bool_or(reject_reason IS NULL) AS has_valid,
         arg_max_null(status, (fetched_at, response_id)) AS last_status,
         arg_max_null(reject_reason, (fetched_at, response_id)) AS last_reason,
         count(DISTINCT response_id) AS landings
  FROM guard WHERE endpoint IN ('activity', 'effort') GROUP BY endpoint, request_key),
key_state AS (
  SELECT *, (NOT has_valid AND (coalesce(last_status = 404, false)
             OR coalesce(last_reason IN ('wrong_shape', 'null_member'), false))) AS failed
  FROM key_landings),
latest_valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, request_key
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM guard WHERE reject_reason IS NULL AND endpoint IN ('activity', 'effort')) WHERE rn = 1),
detail_docs AS (
  SELECT request_key,
    TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS effort_id,
    json_extract_string(body, '$.name') AS segment_name,
    TRY_CAST(json_extract_string(body, '$.activity.id') AS BIGINT) AS activity_id,
    json_extract_string(body, '$.activity.name') AS activity_name,
    json_extract_string(body, '$.activity.type') AS activity_type,
    TRY_CAST(json_extract_string(body, '$.segment.elevation_high') AS DOUBLE) AS segment_elevation_high,
    TRY_CAST(json_extract_string(body, '$.segment.elevation_low') AS DOUBLE) AS segment_elevation_low,
    TRY_CAST(json_extract_string(body, '$.segment.distance') AS DOUBLE) AS segment_distance,
    TRY_CAST(json_extract_string(body, '$.activity.max_speed') AS DOUBLE) AS activity_max_speed,
    TRY_CAST(json_extract_string(body, '$.activity.average_speed') AS DOUBLE) AS activity_avg_speed,
    TRY_CAST(json_extract_string(body, '$.activity.start_date') AS TIMESTAMPTZ) AS activity_start_date,
    TRY_CAST(json_extract_string(body, '$.athlete_segment_stats.pr_date') AS DATE) AS segment_pr_date,
    TRY_CAST(json_extract_string(body, '$.athlete_segment_stats.pr_elapsed_time') AS BIGINT) AS segment_pr_time
  FROM latest_valid WHERE endpoint = 'effort')
SELECT * EXCLUDE (request_key) FROM detail_docs
