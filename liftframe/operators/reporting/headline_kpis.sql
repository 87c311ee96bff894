SELECT
    experiment_id,
    count(*) AS total_users,
    least(count(*) FILTER (c), count(*) FILTER (t)) AS smaller_arm_users,
    avg(purchased) FILTER (c) AS control_rate,
    avg(purchased) FILTER (t) AS treatment_rate,
    if(control_rate = 0, 0, (treatment_rate - control_rate) / control_rate) AS relative_lift,
    sum(if(t, revenue, -revenue))::DOUBLE AS revenue_impact
FROM {{arm_units}}
GROUP BY experiment_id
HAVING smaller_arm_users > 0
