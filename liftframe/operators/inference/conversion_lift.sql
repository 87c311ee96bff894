SELECT experiment_id, COLUMNS('^(control|treatment)_'), absolute_lift, relative_lift
FROM {{analyze_experiments}}
WHERE control_users + treatment_users > 0
