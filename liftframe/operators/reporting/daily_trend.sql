SELECT
    experiment_id,
    experiment_date,
    count(*) FILTER (c) AS control_users,
    count(*) FILTER (t) AS treatment_users,
    {{rounded_ratio: 100 * sum(purchased) FILTER (c); control_users; 2}} AS control_pct,
    {{rounded_ratio: 100 * sum(purchased) FILTER (t); treatment_users; 2}} AS treatment_pct
FROM {{arm_units}}
WHERE experiment_date IS NOT NULL
GROUP BY experiment_id, experiment_date
ORDER BY ALL NULLS FIRST
