SELECT l.activity_id,
       (SELECT count(DISTINCT e.effort_id) FROM activity_efforts e WHERE e.activity_id = l.activity_id) AS efforts,
       (SELECT count(DISTINCT e.effort_id) FROM activity_efforts e WHERE e.activity_id = l.activity_id
          AND e.effort_id IN (SELECT effort_id FROM effort_details)) AS detailed,
       EXISTS (SELECT 1 FROM activity_efforts e WHERE e.activity_id = l.activity_id AND e.effort_id IS NULL) AS placeholder,
       EXISTS (SELECT 1 FROM activity_efforts e WHERE e.activity_id = l.activity_id) AS fetched
FROM (SELECT DISTINCT activity_id FROM activity_ledger) l
