SELECT
    experiment_id, COLUMNS('_(users|conversions)$'),
    planned_mde, required_users_per_variant, adequately_powered
FROM {{analyze_experiments}}
WHERE control_users + treatment_users > 0
