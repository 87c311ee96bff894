WITH valued AS (
    SELECT *, (sum(revenue) OVER arm)::DOUBLE / nullif(sum(priced_orders) OVER arm, 0) AS v
    FROM {{arm_units}}
    WINDOW arm AS (PARTITION BY experiment_id, variant)
), arms AS (
    SELECT
        experiment_id, variant, v, sum(priced_orders)::BIGINT AS k,
        count(*) / (count(*) - 1) * sum((revenue - v * priced_orders) ** 2) / k ** 2 AS spread
    FROM valued
    GROUP BY experiment_id, variant, v
    HAVING count(*) FILTER (priced_orders > 0) >= 2
)
SELECT
    experiment_id,
    c.k AS control_orders, t.k AS treatment_orders,
    c.v AS control_value, t.v AS treatment_value,
    t.v - c.v AS difference,
    difference - 1.96 * sqrt(c.spread + t.spread) AS ci_low,
    difference + 1.96 * sqrt(c.spread + t.spread) AS ci_high
FROM arms c
JOIN arms t USING (experiment_id)
WHERE c.variant = 'control' AND t.variant = 'treatment'
