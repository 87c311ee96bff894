SELECT
    experiment_id, user_id, acquisition_channel, device, country, variant,
    {{utc_time: assigned_at}} AS assigned_at,
    started_session, viewed_product, added_to_cart, purchased, revenue::DOUBLE AS revenue
FROM {{units}}
