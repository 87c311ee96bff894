SELECT
    experiment_id,
    variant,
    count(*) AS users,
    count(*) FILTER (viewed_product = 1) AS product_views,
    count(*) FILTER (added_to_cart = 1) AS carts,
    count(*) FILTER (purchased = 1) AS purchasers,
    {{rounded_ratio: purchasers; users; 4}} AS conversion_rate,
    sum(revenue)::DOUBLE AS revenue
FROM {{units}}
GROUP BY experiment_id, variant
