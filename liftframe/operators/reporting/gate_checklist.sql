SELECT
    experiment_id,
    unnest(['Statistical significance', 'Sample-ratio mismatch', 'Planned power']) AS gate,
    if(unnest([significant, srm_passed, adequately_powered]), 'PASS', 'FAIL') AS verdict
FROM {{analyze_experiments}}
