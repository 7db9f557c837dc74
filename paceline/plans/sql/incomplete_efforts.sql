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
activity_docs AS (
  SELECT request_key, fetched_at, CAST(json_extract(body, '$.segment_efforts[*]') AS JSON[]) AS efforts
  FROM latest_valid WHERE endpoint = 'activity'),
doc_elements AS (
  SELECT request_key, unnest(efforts) AS e FROM activity_docs),
doc_pairs AS (
  SELECT DISTINCT request_key, TRY_CAST(e ->> 'id' AS BIGINT) AS effort_id,
         TRY_CAST(json_extract_string(e, '$.activity.id') AS BIGINT) AS activity_id
  FROM doc_elements),
placeholders AS (
  SELECT activity_id, effort_id FROM doc_pairs
  UNION ALL
  SELECT request_key AS activity_id, NULL::BIGINT AS effort_id FROM activity_docs WHERE len(efforts) = 0)
SELECT activity_id, len(s) AS stored, len(l) AS landed,
       len(list_filter(l, lambda x: NOT list_contains(s, x))) AS missing,
       len(list_filter(s, lambda x: NOT list_contains(l, x))) AS extra
FROM (
  SELECT st.activity_id, st.s,
         coalesce((SELECT list(DISTINCT dp.effort_id) FILTER (WHERE dp.effort_id IS NOT NULL) FROM doc_pairs dp
                   WHERE dp.request_key = st.activity_id), []) AS l
  FROM (SELECT activity_id, list(DISTINCT effort_id) AS s FROM activity_efforts WHERE effort_id IS NOT NULL GROUP BY activity_id) st
  WHERE st.activity_id IN (SELECT request_key FROM activity_docs))
WHERE len(list_filter(l, lambda x: NOT list_contains(s, x))) > 0 OR len(list_filter(s, lambda x: NOT list_contains(l, x))) > 0
