SELECT
    experiment_id,
    count(*) FILTER (c) AS control_users,
    count(*) FILTER (t) AS treatment_users,
    count(*) FILTER (c AND purchased = 1) AS control_conversions,
    count(*) FILTER (t AND purchased = 1) AS treatment_conversions
FROM {{arm_units}}
GROUP BY experiment_id
