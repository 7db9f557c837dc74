SELECT coalesce(l.activity_id, a.activity_id) AS activity_id,
       CASE WHEN l.activity_id IS NULL THEN 'missing_in_ledger' ELSE 'missing_in_activities' END AS gap
FROM (SELECT DISTINCT activity_id FROM activity_ledger) l
FULL OUTER JOIN (SELECT DISTINCT activity_id FROM activities) a USING (activity_id)
WHERE l.activity_id IS NULL OR a.activity_id IS NULL
