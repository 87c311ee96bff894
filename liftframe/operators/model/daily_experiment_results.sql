SELECT * RENAME (users AS assigned_users)
FROM {{results_by: experiment_date}}
ORDER BY ALL NULLS FIRST
