WITH scored AS (
    SELECT *, {{pooled_z: xc; nc; xt; nt}} AS z
    FROM {{segment_counts}}
    WHERE dimension <> 'experiment_date' AND nc > 0 AND nt > 0
)
SELECT
    experiment_id, dimension, segment,
    nc AS control_users, nt AS treatment_users,
    xc AS control_conversions, xt AS treatment_conversions,
    lift AS absolute_lift,
    if(xc = 0, 0, lift / (xc / nc)) AS relative_lift,
    z AS z_score,
    if(z < 0, p / 2, 1 - p / 2) AS normal_cdf,
    p AS p_value,
    lift - 1.96 * sqrt({{lift_variance: xc; nc; xt; nt}}) AS ci_low,
    lift + 1.96 * sqrt({{lift_variance: xc; nc; xt; nt}}) AS ci_high,
    p < 0.05 AS significant
FROM (SELECT *, {{two_sided_p: z}} AS p FROM scored)
