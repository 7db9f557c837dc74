SELECT DISTINCT effort_id FROM activity_efforts
