SELECT
    experiment_id, user_id, variant, assigned_at,
    started_session, viewed_product, added_to_cart, purchased
FROM {{user_funnel}}
