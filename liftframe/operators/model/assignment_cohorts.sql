SELECT
    experiment_id, user_id, variant, {{utc_time: assigned_at}} AS assigned_at,
    experiment_date, purchased
FROM {{units}}
