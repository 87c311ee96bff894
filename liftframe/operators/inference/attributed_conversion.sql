WITH counts AS (
    SELECT
        experiment_id,
        count(DISTINCT user_id) FILTER (c) AS nc,
        count(DISTINCT user_id) FILTER (t) AS nt,
        count(DISTINCT user_id) FILTER (c AND event_name = 'purchase' AND hour_no < 168) AS xc,
        count(DISTINCT user_id) FILTER (t AND event_name = 'purchase' AND hour_no < 168) AS xt,
        {{pooled_z: xc; nc; xt; nt}} AS z_score
    FROM {{member_events}}
    GROUP BY experiment_id
)
SELECT
    experiment_id,
    nc AS control_users, nt AS treatment_users,
    xc AS control_conversions, xt AS treatment_conversions,
    xt / nt - xc / nc AS absolute_lift,
    z_score,
    {{two_sided_p: z_score}} AS p_value,
    absolute_lift - 1.96 * sqrt({{lift_variance: xc; nc; xt; nt}}) AS ci_low,
    absolute_lift + 1.96 * sqrt({{lift_variance: xc; nc; xt; nt}}) AS ci_high
FROM counts
WHERE nc > 0 AND nt > 0
