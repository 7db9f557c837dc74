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
    FROM parsed_elements WHERE activity_id IS NOT NULL) WHERE rn = 1),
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
accounts AS (SELECT activity_id, account_id FROM listed),
pending_acts AS (
  SELECT DISTINCT l.activity_id FROM activity_ledger l
  WHERE NOT EXISTS (SELECT 1 FROM activity_efforts e WHERE e.activity_id = l.activity_id)),
pending_effs AS (
  SELECT DISTINCT e.effort_id FROM activity_efforts e
  WHERE e.effort_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM effort_details d WHERE d.effort_id = e.effort_id)),
effort_owner AS (
  SELECT effort_id, min(activity_id) AS activity_id FROM activity_efforts
  WHERE effort_id IS NOT NULL GROUP BY effort_id),
failed_acts AS (SELECT request_key AS activity_id FROM key_state WHERE endpoint = 'activity' AND failed),
failed_effs AS (SELECT request_key AS effort_id FROM key_state WHERE endpoint = 'effort' AND failed),
pa AS (
  SELECT p.activity_id, a.account_id FROM pending_acts p LEFT JOIN accounts a USING (activity_id)
  WHERE p.activity_id NOT IN (SELECT activity_id FROM failed_acts)),
pe AS (
  SELECT p.effort_id, a.account_id FROM pending_effs p
  LEFT JOIN effort_owner o USING (effort_id) LEFT JOIN accounts a ON a.activity_id = o.activity_id
  WHERE p.effort_id NOT IN (SELECT effort_id FROM failed_effs))
SELECT account_id,
  coalesce(listed, 0) AS listed, coalesce(unsynced, 0) AS unsynced, coalesce(ap, 0) AS activities_pending,
  coalesce(ep, 0) AS efforts_pending, coalesce(fl, 0) AS failed
FROM (SELECT account_id, count(*) AS listed,
             count(*) FILTER (WHERE activity_id NOT IN (SELECT activity_id FROM activity_ledger)
                               OR activity_id NOT IN (SELECT activity_id FROM activities)) AS unsynced
      FROM listed GROUP BY account_id) x
FULL OUTER JOIN (SELECT account_id, count(*) AS ap FROM pa GROUP BY account_id) y USING (account_id)
FULL OUTER JOIN (SELECT account_id, count(*) AS ep FROM pe GROUP BY account_id) z USING (account_id)
FULL OUTER JOIN (
  SELECT account_id, count(*) AS fl FROM (
    SELECT a.account_id FROM pending_acts p LEFT JOIN accounts a USING (activity_id)
    WHERE p.activity_id IN (SELECT activity_id FROM failed_acts)
    UNION ALL
    SELECT a.account_id FROM pending_effs p LEFT JOIN effort_owner o USING (effort_id)
    LEFT JOIN accounts a ON a.activity_id = o.activity_id
    WHERE p.effort_id IN (SELECT effort_id FROM failed_effs)) GROUP BY account_id) w USING (account_id)
