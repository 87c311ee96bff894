-- Each variant's results for every value of one column of the units.
SELECT
    experiment_id,
    $1,
    variant,
    count(*) AS users,
    count(*) FILTER (purchased = 1) AS purchasers,
    {{rounded_ratio: 100 * purchasers; users; 2}} AS conversion_pct,
    {{rounded_ratio: sum(revenue); users; 2}} AS revenue_per_user
FROM {{units}}
GROUP BY experiment_id, $1, variant
