SELECT DISTINCT 'effort_without_ledger' AS problem, activity_id, effort_id FROM activity_efforts e
WHERE NOT EXISTS (SELECT 1 FROM activity_ledger l WHERE l.activity_id = e.activity_id)
UNION
SELECT DISTINCT 'detail_without_effort', activity_id, effort_id FROM effort_details d
WHERE NOT EXISTS (SELECT 1 FROM activity_efforts e WHERE e.effort_id = d.effort_id)
UNION
SELECT DISTINCT 'detail_activity_mismatch', activity_id, effort_id FROM effort_details d
WHERE d.activity_id IS NULL
   OR (EXISTS (SELECT 1 FROM activity_efforts e WHERE e.effort_id = d.effort_id)
       AND NOT EXISTS (SELECT 1 FROM activity_efforts e WHERE e.effort_id = d.effort_id AND e.activity_id = d.activity_id))
