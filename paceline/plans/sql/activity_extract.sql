-- run_ts: 2027-01-01T00:00:00+00:00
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
listing_arrays AS (
  SELECT response_id, account_id, request_key AS page, fetched_at,
         CAST(json_extract(body, '$[*]') AS JSON[]) AS arr
  FROM guard WHERE endpoint = 'listing' AND reject_reason IS NULL),
elements AS (
  SELECT response_id, account_id, page, fetched_at,
         generate_subscripts(arr, 1) - 1 AS position, unnest(arr) AS el
  FROM listing_arrays),
parsed_elements AS (
  SELECT response_id, account_id, page, fetched_at, position,
         TRY_CAST(el ->> 'id' AS BIGINT) AS activity_id,
         TRY_CAST(el ->> 'start_date' AS TIMESTAMPTZ) AS start_date,
         el ->> 'name' AS activity_name,
         TRY_CAST(el ->> 'distance' AS DOUBLE) AS distance,
         TRY_CAST(el ->> 'moving_time' AS BIGINT) AS moving_time,
         TRY_CAST(el ->> 'elapsed_time' AS BIGINT) AS elapsed_time,
         el ->> 'sport_type' AS sport_type,
         TRY_CAST(el ->> 'total_elevation_gain' AS DOUBLE) AS total_elevation_gain
  FROM elements),
listed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id
                                 ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
    FROM parsed_elements WHERE activity_id IS NOT NULL) WHERE rn = 1)
SELECT activity_id, start_date, activity_name, distance, moving_time, elapsed_time,
       sport_type, total_elevation_gain, 'activity_information' AS ingest_file_name, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS ingested_at
FROM listed
