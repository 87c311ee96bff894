SELECT experiment_id, absolute_lift, significant, srm_passed, adequately_powered, recommendation
FROM {{analyze_experiments}}
