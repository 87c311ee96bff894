WITH compared AS (
    SELECT
        experiment_id,
        count(*) FILTER (c) AS control_users,
        count(*) FILTER (t) AS treatment_users,
        avg(revenue) FILTER (c)::DOUBLE AS control_mean,
        avg(revenue) FILTER (t)::DOUBLE AS treatment_mean,
        treatment_mean - control_mean AS difference,
        sqrt(
            var_samp(revenue) FILTER (c) / control_users
            + var_samp(revenue) FILTER (t) / treatment_users
        ) AS std_error,
        if(std_error = 0, 0, difference / std_error) AS z_score
    FROM {{arm_units}}
    GROUP BY experiment_id
    HAVING control_users >= 2 AND treatment_users >= 2
)
SELECT
    *,
    {{two_sided_p: z_score}} AS p_value,
    difference - 1.96 * std_error AS ci_low,
    difference + 1.96 * std_error AS ci_high
FROM compared
