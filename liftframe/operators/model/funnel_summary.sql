SELECT
    experiment_id,
    variant,
    count(*) AS sessions,
    count(*) FILTER (viewed_product = 1) AS product_views,
    count(*) FILTER (added_to_cart = 1) AS carts,
    count(*) FILTER (purchased = 1) AS purchases,
    {{rounded_ratio: 100 * product_views; sessions; 2}} AS session_to_view_pct,
    {{rounded_ratio: 100 * carts; product_views; 2}} AS view_to_cart_pct,
    {{rounded_ratio: 100 * purchases; carts; 2}} AS cart_to_purchase_pct
FROM {{units}}
GROUP BY experiment_id, variant
ORDER BY ALL NULLS FIRST
