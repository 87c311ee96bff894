-- One row per arm and step of the funnel.
SELECT
    experiment_id,
    variant,
    unnest([1, 2, 3]) AS step_no,
    unnest(['session_to_view', 'view_to_cart', 'cart_to_purchase']) AS step,
    unnest([session_to_view_pct, view_to_cart_pct, cart_to_purchase_pct]) AS step_pct,
    unnest([sessions, product_views, carts]) AS users_before,
    unnest([product_views, carts, purchases]) AS users_after
FROM {{funnel_summary}}
WHERE variant IN ('control', 'treatment')
