WITH key_list AS (
  SELECT DISTINCT 'activity' AS endpoint, activity_id AS request_key FROM activity_ledger
  UNION SELECT DISTINCT 'effort', effort_id FROM activity_efforts WHERE effort_id IS NOT NULL),
r AS (SELECT DISTINCT response_id, endpoint, request_key, status, fetched_at FROM responses),
last_landing AS (
  SELECT endpoint, request_key, arg_max_null(response_id, (fetched_at, response_id)) AS response_id,
         arg_max_null(status, (fetched_at, response_id)) AS status, max(fetched_at) AS fetched_at,
         count(DISTINCT response_id) AS landings
  FROM r GROUP BY endpoint, request_key)
SELECT k.endpoint, k.request_key, l.response_id, l.status, l.fetched_at, coalesce(l.landings, 0) AS landings
FROM key_list k LEFT JOIN last_landing l USING (endpoint, request_key)
