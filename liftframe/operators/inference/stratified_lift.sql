WITH cells AS (
    SELECT
        experiment_id,
        count(*) FILTER (c) AS nc, count(*) FILTER (c AND purchased = 1) AS xc,
        count(*) FILTER (t) AS nt, count(*) FILTER (t AND purchased = 1) AS xt,
        sum(count(*)) OVER (PARTITION BY experiment_id) AS everyone
    FROM {{arm_units}}
    GROUP BY experiment_id, device, acquisition_channel
), used AS (
    SELECT *, (nc + nt) / sum(nc + nt) OVER (PARTITION BY experiment_id) AS w
    FROM cells
    WHERE nc > 0 AND nt > 0
)
SELECT
    experiment_id,
    count(*) AS strata,
    sum(nc + nt)::BIGINT AS users_used,
    max(everyone)::BIGINT - users_used AS users_skipped,
    sum(w * (xt / nt - xc / nc)) AS absolute_lift,
    sqrt(sum(w * w * {{lift_variance: xc; nc; xt; nt}})) AS std_error,
    absolute_lift - 1.96 * std_error AS ci_low,
    absolute_lift + 1.96 * std_error AS ci_high
FROM used
GROUP BY experiment_id
