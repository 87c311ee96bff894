WITH spent AS (
    SELECT
        experiment_id,
        variant = 'treatment' AS t,
        coalesce(sum(revenue) FILTER (
            ordered_at >= assigned_at - INTERVAL 336 HOUR AND ordered_at < assigned_at
        ), 0)::DOUBLE AS x,
        coalesce(sum(revenue) FILTER (
            ordered_at >= assigned_at AND ordered_at < assigned_at + INTERVAL 336 HOUR
        ), 0)::DOUBLE AS y
    FROM {{members}}
    LEFT JOIN (SELECT DISTINCT * FROM shop_orders) USING (user_id)
    GROUP BY experiment_id, user_id, variant
), fitted AS (
    SELECT
        experiment_id,
        min(x) = max(x) OR min(y) = max(y) AS constant,
        if(constant, 0, regr_slope(y, x)) AS theta,
        if(constant, 0, corr(x, y) ** 2) AS variance_reduction
    FROM spent
    GROUP BY experiment_id
    HAVING count(*) FILTER (t) >= 2 AND count(*) FILTER (NOT t) >= 2
), arms AS (
    SELECT
        experiment_id, theta, variance_reduction, if(t, 1, -1) AS side,
        avg(y) AS raw, avg(y - theta * x) AS adjusted, var_samp(y - theta * x) / count(*) AS spread
    FROM spent
    JOIN fitted USING (experiment_id)
    GROUP BY ALL
)
SELECT
    experiment_id, theta, variance_reduction,
    sum(side * raw) AS raw_difference,
    sum(side * adjusted) AS adjusted_difference,
    adjusted_difference - 1.96 * sqrt(sum(spread)) AS ci_low,
    adjusted_difference + 1.96 * sqrt(sum(spread)) AS ci_high
FROM arms
GROUP BY experiment_id, theta, variance_reduction
