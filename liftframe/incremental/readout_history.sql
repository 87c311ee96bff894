WITH known AS (
    SELECT snapshot_date, user_id, bool_or(event_name = 'purchase') AS bought
    FROM (SELECT DISTINCT {{utc_date: received_at}} AS snapshot_date FROM shop_events)
    JOIN shop_events ON {{utc_date: received_at}} <= snapshot_date
    GROUP BY ALL
)
SELECT
    snapshot_date, experiment_id, variant,
    count(*) AS users, count(*) FILTER (bought) AS purchasers, purchasers / users AS conversion_rate
FROM {{arm_units}}
JOIN known USING (user_id)
WHERE experiment_date <= snapshot_date
GROUP BY snapshot_date, experiment_id, variant
