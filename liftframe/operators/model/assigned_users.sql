SELECT DISTINCT
    user_id, experiment_id, variant, {{utc_time: assigned_at}} AS assigned_at,
    acquisition_channel, device, country
FROM shop_assignments
JOIN shop_users USING (user_id)
