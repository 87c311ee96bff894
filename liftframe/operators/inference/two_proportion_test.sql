SELECT experiment_id, COLUMNS('_(users|conversions)$'), z_score, p_value
FROM {{analyze_experiments}}
WHERE control_users + treatment_users > 0
