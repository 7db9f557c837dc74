SELECT effort_key, effort_id, activity_id FROM activity_efforts WHERE effort_id IS NOT NULL
