SELECT * EXCLUDE (sessions), 100 * users / sessions AS share_pct
FROM (
    SELECT
        experiment_id, variant, sessions,
        unnest([1, 2, 3, 4]) AS stage_no,
        unnest(['Sessions', 'Product views', 'Added to cart', 'Purchases']) AS stage,
        unnest([sessions, product_views, carts, purchases]) AS users
    FROM {{funnel_summary}}
    WHERE variant IN ('control', 'treatment')
)
