SELECT
    experiment_id,
    control_users + treatment_users AS users,
    relative_lift,
    p_value,
    if(srm_passed, 'pass', 'fail') AS srm_check,
    if(adequately_powered, 'pass', 'fail') AS power_check,
    recommendation
FROM {{analyze_experiments}}
