SELECT * EXCLUDE (step_no)
FROM {{funnel_steps}}
WHERE step_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id, variant ORDER BY step_pct, step_no) = 1
