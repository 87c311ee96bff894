WITH days AS (
    SELECT
        experiment_id, user_id, c, t, {{utc_date: assigned_at}} AS assigned_on,
        min({{utc_date: event_at}}) FILTER (event_name = 'purchase') AS converted_on
    FROM {{member_events}}
    GROUP BY ALL
), looks AS (
    SELECT
        experiment_id,
        look_date,
        count(*) FILTER (c) AS nc, count(*) FILTER (c AND converted_on <= look_date) AS xc,
        count(*) FILTER (t) AS nt, count(*) FILTER (t AND converted_on <= look_date) AS xt,
        xt / nullif(nt, 0) - xc / nullif(nc, 0) AS d,
        {{lift_variance: xc; nc; xt; nt}} AS v,
        0.025 ** 2 AS mixture
    FROM (SELECT DISTINCT experiment_id, unnest([assigned_on, converted_on]) AS look_date FROM days)
    JOIN days USING (experiment_id)
    WHERE assigned_on <= look_date
    GROUP BY experiment_id, look_date
)
SELECT
    experiment_id, look_date,
    nc AS control_users, nt AS treatment_users,
    xc AS control_conversions, xt AS treatment_conversions,
    d AS absolute_lift,
    least(1, exp(-max(
        if(
            v = 0 OR least(nc, nt) < 100,
            0,
            ln(v / (v + mixture)) / 2 + mixture * d * d / (2 * v * (v + mixture))
        )
    ) OVER (PARTITION BY experiment_id ORDER BY look_date))) AS always_valid_p,
    always_valid_p < 0.05 AS may_stop
FROM looks
