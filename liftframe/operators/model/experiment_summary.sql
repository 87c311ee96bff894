WITH variants AS (
    SELECT experiment_id, variant,
        count(*) AS users, count(*) FILTER (purchased = 1) AS purchasers, sum(revenue) AS spent
    FROM {{units}}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (spent),
    {{rounded_ratio: purchasers; users; 4}} AS conversion_rate,
    spent::DOUBLE AS revenue,
    {{rounded_ratio: spent; users; 2}} AS revenue_per_user,
    {{rounded_ratio: spent; purchasers; 2}} AS average_order_value
FROM variants
ORDER BY ALL NULLS FIRST
