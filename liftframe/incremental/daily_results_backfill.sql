SELECT
    experiment_id,
    experiment_date,
    variant,
    count(*) AS assigned_users,
    count(*) FILTER (purchased = 1) AS purchasers,
    nullif(count(early.user_id), 0) AS old_users,
    if(old_users IS NULL, NULL, count(*) FILTER (early.bought)) AS old_purchasers,
    CASE
        WHEN old_users IS NULL THEN 'inserted'
        WHEN old_users <> assigned_users OR old_purchasers <> purchasers THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM {{units}}
LEFT JOIN (
    SELECT user_id, bool_or(event_name = 'purchase') AS bought
    FROM shop_events
    WHERE received_at < TIMESTAMPTZ '2025-04-21 00:00:00+00'
    GROUP BY user_id
) early USING (user_id)
GROUP BY experiment_id, experiment_date, variant
