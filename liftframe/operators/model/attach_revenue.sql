SELECT
    experiment_id, user_id, variant, {{utc_time: assigned_at}} AS assigned_at,
    priced_orders, revenue::DOUBLE AS revenue
FROM {{units}}
