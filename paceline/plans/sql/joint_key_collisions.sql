SELECT effort_key, count(DISTINCT (effort_id, activity_id)) AS pairs,
       min(activity_id) AS min_activity_id, max(activity_id) AS max_activity_id
FROM activity_efforts GROUP BY effort_key HAVING count(DISTINCT (effort_id, activity_id)) >= 2
