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
keys3 AS (
  SELECT endpoint, account_id, request_key,
         bool_or(reject_reason IS NULL) AS has_valid,
         arg_max_null(status, (fetched_at, response_id)) AS last_status,
         arg_max_null(reject_reason, (fetched_at, response_id)) AS last_reason,
         max(fetched_at) AS last_fetched_at,
         count(DISTINCT response_id) AS attempts
  FROM guard GROUP BY endpoint, account_id, request_key)
SELECT endpoint, account_id, request_key, last_status, last_reason, attempts, last_fetched_at
FROM keys3 WHERE NOT has_valid AND (last_status = 404
      OR (last_status = 200 AND last_reason IN ('wrong_shape', 'null_member')))
