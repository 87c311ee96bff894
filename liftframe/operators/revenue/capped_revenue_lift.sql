WITH units AS {{arm_units}},
caps AS (
    SELECT experiment_id, list(revenue ORDER BY revenue)[(99 * count(*) + 99) // 100] AS cap
    FROM units
    WHERE revenue > 0
    GROUP BY experiment_id
), compared AS (
    SELECT
        experiment_id,
        cap::DOUBLE AS revenue_cap,
        count(*) FILTER (revenue > cap) AS capped_users,
        avg(amount) FILTER (c) AS control_mean,
        avg(amount) FILTER (t) AS treatment_mean,
        treatment_mean - control_mean AS difference,
        1.96 * sqrt(
            var_samp(amount) FILTER (c) / count(*) FILTER (c)
            + var_samp(amount) FILTER (t) / count(*) FILTER (t)
        ) AS margin
    FROM (
        SELECT *, least(revenue, cap)::DOUBLE AS amount FROM units JOIN caps USING (experiment_id)
    )
    GROUP BY experiment_id, cap
    HAVING count(*) FILTER (c) >= 2 AND count(*) FILTER (t) >= 2
)
SELECT * EXCLUDE (margin), difference - margin AS ci_low, difference + margin AS ci_high
FROM compared
