WITH counts (experiment_id, nc, nt, xc, xt) AS (
    SELECT experiment_id, coalesce(COLUMNS('^(control|treatment)_'), 0)
    FROM (SELECT DISTINCT experiment_id FROM shop_assignments)
    LEFT JOIN {{pair_arms}} USING (experiment_id)
), statistics AS (
    SELECT
        *,
        {{pooled_z: xc; nc; xt; nt}} AS z,
        sqrt({{lift_variance: xc; nc; xt; nt}}) AS std_error,
        (nc - nt) / sqrt(nullif(nc + nt, 0)) AS split_z
    FROM counts
), tails AS (
    SELECT *, {{two_sided_p: z}} AS p, {{two_sided_p: split_z}} AS split_p FROM statistics
)
SELECT
    experiment_id,
    nc AS control_users,
    nt AS treatment_users,
    xc AS control_conversions,
    xt AS treatment_conversions,
    xc / nullif(nc, 0) AS control_rate,
    xt / nullif(nt, 0) AS treatment_rate,
    treatment_rate - control_rate AS absolute_lift,
    if(xc = 0, 0 * absolute_lift, absolute_lift / control_rate) AS relative_lift,
    z AS z_score,
    p AS p_value,
    absolute_lift - 1.96 * std_error AS ci_low,
    absolute_lift + 1.96 * std_error AS ci_high,
    coalesce(p < 0.05, false) AS significant,
    (nc - nt) ** 2 / nullif(nc + nt, 0) AS srm_chi_square,
    split_p AS srm_p_value,
    coalesce(split_p >= 0.01, false) AS srm_passed,
    0.025::DOUBLE AS planned_mde,
    if(nt > 0, {{users_per_arm: control_rate; planned_mde}}, NULL) AS required_users_per_variant,
    coalesce(least(nc, nt) >= required_users_per_variant, false) AS adequately_powered,
    CASE
        WHEN nc = 0 OR nt = 0 THEN 'missing_arm'
        WHEN xc = 0 OR control_rate >= 0.975 THEN 'invalid_baseline'
        ELSE 'ok'
    END AS status,
    if(
        significant AND absolute_lift > 0 AND srm_passed AND adequately_powered,
        'Ship treatment',
        'Do not ship; collect more evidence'
    ) AS recommendation
FROM tails
