SELECT
    experiment_id,
    mde_basis_points,
    control_conversions / control_users AS baseline,
    {{users_per_arm: baseline; mde_basis_points / 10000}} AS required_users,
    least(control_users, treatment_users) AS smaller_arm_users,
    required_users - least(required_users, smaller_arm_users) AS users_lacking,
    coalesce(users_lacking = 0, false) AS adequately_powered
FROM (SELECT *, unnest([50, 100, 250, 500]) AS mde_basis_points FROM {{pair_arms}})
WHERE control_users > 0
