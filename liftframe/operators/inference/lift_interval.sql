SELECT experiment_id, COLUMNS('_(users|conversions)$'), ci_low, ci_high
FROM {{analyze_experiments}}
WHERE control_users + treatment_users > 0
