SELECT
    experiment_id,
    step,
    max(step_pct) FILTER (variant = 'control') AS control_pct,
    max(step_pct) FILTER (variant = 'treatment') AS treatment_pct,
    round(treatment_pct - control_pct, 2) AS lift_points
FROM {{funnel_steps}}
GROUP BY experiment_id, step
